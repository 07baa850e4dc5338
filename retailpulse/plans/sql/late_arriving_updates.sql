-- Per load day: order feed rows changed more than 30 days after their order was created.
WITH f AS (
  SELECT CAST(try_strptime(row_updated_at, '%Y-%m-%dT%H:%M:%S') AS DATE) AS load_day, network_order_id,
    epoch_us(try_strptime(row_updated_at, '%Y-%m-%dT%H:%M:%S')) - epoch_us(try_strptime(o_created_at, '%Y-%m-%dT%H:%M:%S')) AS lag_us
  FROM order_feed
)
SELECT load_day, count(*) AS late_rows, count(DISTINCT network_order_id) AS late_orders, max(lag_us / 86400000000.0) AS max_lag_days
FROM f WHERE lag_us IS NOT NULL AND lag_us / 86400000000.0 > 30 GROUP BY load_day
