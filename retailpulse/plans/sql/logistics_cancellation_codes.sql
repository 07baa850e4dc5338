-- Per normalised cancellation code: cancelled shipments carrying it, and their rows.
WITH s AS ({logistics_shipments}),
c AS (SELECT bpp_id, order_id, transaction_id,
        coalesce(nullif(regexp_extract(CASE WHEN length(cancellation_code) >= 3 THEN right(cancellation_code, 3) END, '[0-9]+'), ''), '052') AS code
      FROM s WHERE latest_order_status = 'Cancelled')
SELECT code, count(DISTINCT (bpp_id, order_id, transaction_id)) AS shipments, count(*) AS rows FROM c GROUP BY code
