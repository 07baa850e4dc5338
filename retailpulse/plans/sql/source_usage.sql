-- Catalogued measures per dictionary table.
SELECT source, count(*) AS measures FROM (SELECT unnest(source_list) AS source FROM {measure_records} r) GROUP BY source
