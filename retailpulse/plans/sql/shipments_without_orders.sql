-- Per logistics provider: shipments whose retail order id is missing or unknown to the order feed.
WITH ids AS (SELECT DISTINCT lower(network_order_id) AS k FROM order_feed WHERE network_order_id IS NOT NULL),
s AS (
  SELECT bpp_id, order_id, transaction_id,
    bool_or(lower(network_retail_order_id) IN (SELECT k FROM ids)) AS matched,
    bool_and(network_retail_order_id IS NULL) AS no_ref
  FROM logistics_feed WHERE bpp_id IS NOT NULL AND order_id IS NOT NULL AND transaction_id IS NOT NULL
  GROUP BY ALL
)
SELECT bpp_id, count(*) AS orphaned, count(*) FILTER (WHERE no_ref) AS no_retail_id
FROM s WHERE NOT coalesce(matched, false) GROUP BY bpp_id
