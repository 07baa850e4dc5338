-- Per feed and load day: rows received and distinct orders or shipments touched.
SELECT 'orders' AS feed, CAST(try_strptime(row_updated_at, '%Y-%m-%dT%H:%M:%S') AS DATE) AS load_day,
  count(*) AS rows, count(DISTINCT network_order_id) AS ids
FROM order_feed GROUP BY ALL
UNION ALL
SELECT 'logistics', try_cast(CASE WHEN regexp_full_match(left(row_updated_at, 10), '\d{4}-\d{2}-\d{2}') THEN left(row_updated_at, 10) END AS DATE),
  count(*), count(DISTINCT order_id)
FROM logistics_feed GROUP BY ALL
