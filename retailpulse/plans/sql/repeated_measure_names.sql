-- Measure names defined by more than one record in the same sheet.
SELECT sheet_id, table_name, measure_name, count(*) AS records, min(row_no) AS first_row
FROM {measure_records} r GROUP BY ALL HAVING count(*) >= 2
