-- Named cells of the 'pincode' sheet: one row per data row and header position.
WITH h AS (SELECT list_transform(cells, lambda x: regexp_replace(replace(lower(regexp_replace(coalesce(x, ''), '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')), ' ', ''), '[^a-zA-Z0-9_]', '_', 'g')) AS names FROM sheet_grid WHERE sheet = 'pincode' AND row_no = 0 LIMIT 1),
p AS (SELECT unnest(range(len(names))) AS position, names FROM h)
SELECT d.sheet, d.row_no, CAST(p.position AS INTEGER) AS position, p.names[p.position + 1] AS "column", d.cells[p.position + 1] AS value
FROM sheet_grid d, p WHERE d.sheet = 'pincode' AND d.row_no > 0
