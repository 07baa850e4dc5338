-- Orders and seller apps per seller-app mask of the seller master.
WITH l AS (SELECT * FROM {lookup_seller_master} x WHERE seller_np_name IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY seller_np_name ORDER BY row_no) = 1)
SELECT l.snp_mask, coalesce(sum(o.no_key), 0) AS orders, count(DISTINCT o.seller_np) AS sellers
FROM order_history o LEFT JOIN l ON o.seller_np = l.seller_np_name
GROUP BY l.snp_mask
