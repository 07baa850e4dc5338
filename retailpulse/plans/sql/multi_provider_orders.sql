-- Per seller app: orders split over two or more providers, their rows and zero-weight rows.
WITH o AS (SELECT seller_np, network_order_id, network_transaction_id, count(DISTINCT provider_id) AS providers,
             count(*) AS rows, count(*) FILTER (WHERE no_key = 0) AS zero_rows
           FROM order_history
           WHERE seller_np IS NOT NULL AND network_order_id IS NOT NULL AND network_transaction_id IS NOT NULL
           GROUP BY ALL)
SELECT seller_np, count(*) AS split_orders, sum(rows) AS split_rows, sum(zero_rows) AS zero_weight_rows
FROM o WHERE providers >= 2 GROUP BY seller_np
