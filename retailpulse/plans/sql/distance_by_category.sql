-- Per retail category: shipments with a road distance, mean and maximum distance.
WITH s AS ({logistics_shipments}),
per AS (SELECT max(network_retail_order_category) AS category, max(motorable_distance) AS km
        FROM s GROUP BY bpp_id, order_id, transaction_id)
SELECT category, count(*) AS shipments, avg(km) AS avg_km, max(km) AS max_km FROM per WHERE km IS NOT NULL GROUP BY category
