-- Rows of the 'buyer_access' sheet as its lookup table, with their sheet row number.
WITH h AS (SELECT list_transform(cells, lambda x: regexp_replace(replace(lower(regexp_replace(coalesce(x, ''), '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')), ' ', ''), '[^a-zA-Z0-9_]', '_', 'g')) AS names FROM sheet_grid WHERE sheet = 'buyer_access' AND row_no = 0 LIMIT 1)
SELECT d.row_no,
  CAST(d.cells[list_position(h.names, 'bapid')] AS VARCHAR) AS "bapid",
  CAST(d.cells[list_position(h.names, 'emailaddress')] AS VARCHAR) AS "email_address",
  CAST(d.cells[list_position(h.names, 'tsp')] AS VARCHAR) AS "tsp",
  CAST(d.cells[list_position(h.names, 'updatedate')] AS VARCHAR) AS "update_date"
FROM sheet_grid d, h WHERE d.sheet = 'buyer_access' AND d.row_no > 0
