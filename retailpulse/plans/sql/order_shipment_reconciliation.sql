-- Orders per (latest stored status, shipment state in the logistics feed).
WITH o AS (
  SELECT lower(network_order_id) AS k, network_order_status AS st
  FROM order_history WHERE network_order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(network_order_id)
                             ORDER BY updated_at DESC NULLS LAST, network_order_status DESC NULLS LAST) = 1
),
s AS (
  SELECT lower(network_retail_order_id) AS k,
    CASE WHEN bool_or(latest_order_status = 'Completed') THEN 'delivered'
         WHEN bool_or(latest_order_status = 'Cancelled') THEN 'cancelled' ELSE 'open' END AS state
  FROM logistics_feed WHERE network_retail_order_id IS NOT NULL GROUP BY 1
)
SELECT o.st AS order_status, coalesce(s.state, 'none') AS shipment_state, count(*) AS orders
FROM o LEFT JOIN s USING (k) GROUP BY ALL
