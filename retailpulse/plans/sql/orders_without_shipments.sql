-- Per seller app: delivered stored orders that no logistics feed row refers to.
SELECT seller_np, count(DISTINCT lower(network_order_id)) AS orders, count(*) AS rows
FROM order_history o
WHERE network_order_status = 'Delivered' AND network_order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM logistics_feed l WHERE lower(l.network_retail_order_id) = lower(o.network_order_id))
GROUP BY seller_np
