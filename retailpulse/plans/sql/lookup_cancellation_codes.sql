-- Rows of the 'cancellation_codes' sheet as its lookup table, with their sheet row number.
WITH h AS (SELECT list_transform(cells, lambda x: regexp_replace(replace(lower(regexp_replace(coalesce(x, ''), '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')), ' ', ''), '[^a-zA-Z0-9_]', '_', 'g')) AS names FROM sheet_grid WHERE sheet = 'cancellation_codes' AND row_no = 0 LIMIT 1)
SELECT d.row_no,
  CAST(d.cells[list_position(h.names, 'code')] AS VARCHAR) AS "code",
  CAST(d.cells[list_position(h.names, 'reasonforcancellation')] AS VARCHAR) AS "reason_for_cancellation",
  CAST(d.cells[list_position(h.names, 'triggersrto')] AS VARCHAR) AS "is_triggers_rto",
  CAST(d.cells[list_position(h.names, 'by')] AS VARCHAR) AS "by",
  CAST(d.cells[list_position(h.names, 'attributedto')] AS VARCHAR) AS "attributed_to",
  CAST(d.cells[list_position(h.names, 'whetherapplicableforpartcancel')] AS VARCHAR) AS "whether_applicable_for_part_cancel",
  CAST(d.cells[list_position(h.names, 'sorting')] AS VARCHAR) AS "sorting"
FROM sheet_grid d, h WHERE d.sheet = 'cancellation_codes' AND d.row_no > 0
