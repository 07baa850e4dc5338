-- Rows of the 'pincode' sheet as its lookup table, with their sheet row number.
WITH h AS (SELECT list_transform(cells, lambda x: regexp_replace(replace(lower(regexp_replace(coalesce(x, ''), '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')), ' ', ''), '[^a-zA-Z0-9_]', '_', 'g')) AS names FROM sheet_grid WHERE sheet = 'pincode' AND row_no = 0 LIMIT 1)
SELECT d.row_no,
  CAST(d.cells[list_position(h.names, 'pincode')] AS VARCHAR) AS "pincode",
  CAST(d.cells[list_position(h.names, 'districtname')] AS VARCHAR) AS "districtname",
  CAST(d.cells[list_position(h.names, 'statename')] AS VARCHAR) AS "statename",
  CAST(d.cells[list_position(h.names, 'tier')] AS VARCHAR) AS "tier",
  CAST(d.cells[list_position(h.names, 'zones')] AS VARCHAR) AS "zones"
FROM sheet_grid d, h WHERE d.sheet = 'pincode' AND d.row_no > 0
