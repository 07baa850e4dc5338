-- The measure catalogue: one row per measure record.
SELECT sheet_id, row_no, table_name, measure_name, array_to_string(source_list, ', ') AS "Sources", measures
FROM {measure_records} r
