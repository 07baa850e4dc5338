-- Cancelled orders and rows per cancellation code, with the code's reason.
WITH l AS (SELECT * FROM {lookup_cancellation_codes} x WHERE code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_no) = 1)
SELECT o.cancellation_code, any_value(l.reason_for_cancellation) AS reason_for_cancellation,
  coalesce(sum(o.no_key), 0) AS orders, count(*) AS rows
FROM order_history o LEFT JOIN l ON o.cancellation_code = l.code
WHERE o.network_order_status = 'Cancelled'
GROUP BY o.cancellation_code
