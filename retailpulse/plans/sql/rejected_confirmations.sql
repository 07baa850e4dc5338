-- Per load day and seller app: order feed rows dropped for a rejected confirmation.
SELECT CAST(try_strptime(row_updated_at, '%Y-%m-%dT%H:%M:%S') AS DATE) AS load_day, seller_np_name,
  count(*) AS rejected_rows, count(DISTINCT network_order_id) AS rejected_orders
FROM order_feed
WHERE (upper(on_confirm_sync_response) = 'NACK' OR on_confirm_error_code IS NOT NULL)
  AND try_strptime(row_updated_at, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
GROUP BY ALL
