-- Per retail category: shipments and the share paid cash on delivery.
WITH s AS ({logistics_shipments}),
per AS (SELECT max(network_retail_order_category) AS category,
          max(CASE WHEN lower(trim(cod_order)) = 'yes' THEN 1 ELSE 0 END) AS cod
        FROM s GROUP BY bpp_id, order_id, transaction_id)
SELECT category, count(*) AS shipments, CAST(sum(cod) AS BIGINT) AS cod_shipments, sum(cod) / count(*) AS cod_share
FROM per GROUP BY category
