-- Per order date and fulfilment status: shipments that ever reached that status.
WITH s AS ({logistics_shipments})
SELECT order_date, fulfillment_status, count(DISTINCT (bpp_id, order_id, transaction_id)) AS shipments
FROM s WHERE fulfillment_status IS NOT NULL GROUP BY ALL
