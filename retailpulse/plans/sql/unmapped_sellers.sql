-- Seller apps of the order feed missing from the seller master.
SELECT seller_np_name, count(*) AS rows, count(DISTINCT network_order_id) AS orders
FROM order_feed
WHERE seller_np_name IS NOT NULL
  AND seller_np_name NOT IN (SELECT seller_np_name FROM {lookup_seller_master} l WHERE seller_np_name IS NOT NULL)
GROUP BY seller_np_name
