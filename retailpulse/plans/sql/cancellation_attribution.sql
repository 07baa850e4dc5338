-- Cancelled orders per attributed party, and those that trigger a return to origin.
WITH l AS (SELECT * FROM {lookup_cancellation_codes} x WHERE code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_no) = 1)
SELECT l.attributed_to, coalesce(sum(o.no_key), 0) AS orders,
  coalesce(sum(CASE WHEN lower(trim(l.is_triggers_rto)) = 'yes' THEN o.no_key END), 0) AS rto_orders
FROM order_history o LEFT JOIN l ON o.cancellation_code = l.code
WHERE o.network_order_status = 'Cancelled'
GROUP BY l.attributed_to
