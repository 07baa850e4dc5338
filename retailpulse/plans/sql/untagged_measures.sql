-- Per sheet: measures, those mentioning no dictionary table, and those with an empty formula.
SELECT sheet_id, count(*) AS measures, count(*) FILTER (WHERE len(source_list) = 0) AS untagged,
  count(*) FILTER (WHERE measures = '') AS empty_formula
FROM {measure_records} r GROUP BY sheet_id
