-- Per e-mail address: order rows and orders of the buyer apps it may see.
WITH g AS (SELECT DISTINCT lower(trim(email_address)) AS email_address, bapid AS app FROM {lookup_buyer_access} x
           WHERE email_address IS NOT NULL AND trim(email_address) <> '' AND bapid IS NOT NULL AND bapid <> '')
SELECT g.email_address, count(o.buyer_np) AS visible_rows, coalesce(sum(o.no_key), 0) AS visible_orders
FROM g LEFT JOIN order_history o ON o.buyer_np = g.app
GROUP BY g.email_address
