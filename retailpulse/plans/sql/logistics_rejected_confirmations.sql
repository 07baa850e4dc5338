-- Per load day and logistics provider: rejected-confirmation rows and shipments.
WITH r AS (
  SELECT try_cast(CASE WHEN regexp_full_match(left(row_updated_at, 10), '\d{4}-\d{2}-\d{2}') THEN left(row_updated_at, 10) END AS DATE) AS load_day,
    bpp_id, order_id, transaction_id
  FROM logistics_feed WHERE upper(on_confirm_sync_response) = 'NACK' OR on_confirm_error_code IS NOT NULL
)
SELECT load_day, bpp_id, count(*) AS rejected_rows,
  count(DISTINCT CASE WHEN order_id IS NOT NULL AND transaction_id IS NOT NULL THEN (order_id, transaction_id) END) AS rejected_shipments
FROM r WHERE load_day IS NOT NULL GROUP BY ALL
