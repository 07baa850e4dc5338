-- For each order date, the ten seller apps with the most orders.
WITH g AS (SELECT date, seller_np, coalesce(sum(no_key), 0) AS orders FROM order_history
           WHERE date IS NOT NULL AND seller_np IS NOT NULL GROUP BY ALL)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY orders DESC, seller_np) AS INTEGER) AS rank, seller_np, orders
FROM g QUALIFY rank <= 10
