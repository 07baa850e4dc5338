-- Per logistics provider: delivered shipments and the mean minutes from pickup to delivery.
WITH s AS ({logistics_shipments}),
per AS (SELECT bpp_id, max(delivered) AS d, max(picked) AS p FROM s GROUP BY bpp_id, order_id, transaction_id)
SELECT bpp_id, count(*) AS shipments, avg((epoch_us(d) - epoch_us(p)) / 60000000.0) AS avg_minutes
FROM per WHERE d IS NOT NULL AND p IS NOT NULL GROUP BY bpp_id
