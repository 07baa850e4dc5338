-- Rows of the 'seller_master' sheet as its lookup table, with their sheet row number.
WITH h AS (SELECT list_transform(list_transform(cells, lambda x: regexp_replace(replace(lower(regexp_replace(coalesce(x, ''), '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')), ' ', ''), '[^a-zA-Z0-9_]', '_', 'g')), lambda n: CASE WHEN n = (list_transform(cells, lambda x: regexp_replace(replace(lower(regexp_replace(coalesce(x, ''), '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')), ' ', ''), '[^a-zA-Z0-9_]', '_', 'g')))[1] THEN 'seller_np_name' ELSE n END) AS names FROM sheet_grid WHERE sheet = 'seller_master' AND row_no = 0 LIMIT 1)
SELECT d.row_no,
  CAST(d.cells[list_position(h.names, 'seller_np_name')] AS VARCHAR) AS "seller_np_name",
  CAST(d.cells[list_position(h.names, 'sellernp')] AS VARCHAR) AS "seller_np",
  CAST(d.cells[list_position(h.names, 'updateddate')] AS VARCHAR) AS "updated_date",
  CAST(d.cells[list_position(h.names, 'snpmask')] AS VARCHAR) AS "snp_mask",
  CAST(d.cells[list_position(h.names, 'tsppowered')] AS VARCHAR) AS "tsp_powered",
  CAST(d.cells[list_position(h.names, 'spocemail')] AS VARCHAR) AS "spoc_email"
FROM sheet_grid d, h WHERE d.sheet = 'seller_master' AND d.row_no > 0
