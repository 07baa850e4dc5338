-- Replace keys of the stored shipment table held by several rows.
SELECT bpp_id, order_id, transaction_id, order_created_at, count(*) AS rows, count(DISTINCT fulfillment_status) AS statuses
FROM shipment_master
WHERE bpp_id IS NOT NULL AND order_id IS NOT NULL AND transaction_id IS NOT NULL AND order_created_at IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
