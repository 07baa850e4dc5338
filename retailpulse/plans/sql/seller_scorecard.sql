-- Monthly seller-app scorecard over every dated order row.
WITH o AS (
  SELECT seller_np, date_trunc('month', date) AS month, no_key AS c,
    CASE WHEN network_order_status = 'Delivered' THEN no_key ELSE 0 END AS d,
    CASE WHEN network_order_status = 'Cancelled' THEN no_key ELSE 0 END AS x,
    CASE WHEN network_order_status = 'Delivered' AND updated_at IS NOT NULL AND updated_at <= promised_time THEN no_key ELSE 0 END AS dbo,
    CASE WHEN network_order_status = 'Delivered' AND min_diff > 0 THEN min_diff END AS mins
  FROM order_history WHERE date IS NOT NULL
),
g AS (SELECT seller_np, CAST(month AS DATE) AS month, sum(c) AS confirmed, sum(d) AS delivered, sum(x) AS cancelled,
        sum(dbo) AS dbo, avg(mins) AS avg_delivery_mins FROM o GROUP BY ALL)
SELECT seller_np, month, confirmed, delivered, cancelled, dbo,
  CASE WHEN confirmed <> 0 THEN cancelled / confirmed END AS cancel_rate,
  CASE WHEN delivered <> 0 THEN dbo / delivered END AS on_time_rate, avg_delivery_mins
FROM g
