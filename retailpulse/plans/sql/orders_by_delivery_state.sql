-- Orders, deliveries and on-time deliveries per delivery state and tier.
WITH l AS (SELECT * FROM {lookup_pincode} x WHERE pincode IS NOT NULL QUALIFY row_number() OVER (PARTITION BY pincode ORDER BY row_no) = 1)
SELECT l.statename, l.tier, coalesce(sum(o.no_key), 0) AS orders,
  coalesce(sum(CASE WHEN o.network_order_status = 'Delivered' THEN o.no_key END), 0) AS delivered,
  coalesce(sum(CASE WHEN o.on_time_del = 1 THEN o.no_key END), 0) AS on_time
FROM order_history o LEFT JOIN l ON o.delivery_pincode = l.pincode
GROUP BY l.statename, l.tier
