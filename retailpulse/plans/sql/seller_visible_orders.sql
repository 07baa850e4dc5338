-- Per e-mail address: order rows and orders of the seller apps it may see.
WITH g AS (SELECT DISTINCT lower(trim(email_address)) AS email_address, bppid AS app FROM {lookup_seller_access} x
           WHERE email_address IS NOT NULL AND trim(email_address) <> '' AND bppid IS NOT NULL AND bppid <> '')
SELECT g.email_address, count(o.seller_np) AS visible_rows, coalesce(sum(o.no_key), 0) AS visible_orders
FROM g LEFT JOIN order_history o ON o.seller_np = g.app
GROUP BY g.email_address
