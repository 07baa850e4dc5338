-- The first five measures, in sheet order, that mention two or more dictionary tables.
SELECT sheet_id, row_no, measure_name, array_to_string(source_list, ', ') AS "Sources"
FROM {measure_records} r WHERE len(source_list) >= 2 ORDER BY sheet_id, row_no LIMIT 5
