-- Per load day: order feed rows, distinct rows and extra exact copies.
WITH f AS (SELECT *, CAST(try_strptime(row_updated_at, '%Y-%m-%dT%H:%M:%S') AS DATE) AS load_day FROM order_feed),
copies AS (SELECT *, count(*) AS n FROM f GROUP BY ALL)
SELECT load_day, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(n) AS BIGINT) - count(*) AS extra_copies
FROM copies GROUP BY load_day
