-- Per seller app: order feed rows whose seller or delivery pincode cleanses to 'Undefined'.
WITH f AS (
  SELECT seller_np_name,
    (seller_pincode IS NULL OR seller_pincode = '' OR seller_pincode = 'null' OR seller_pincode LIKE '%*%'
      OR seller_pincode LIKE '%XXX%') AS us,
    (delivery_pincode IS NULL OR delivery_pincode = '' OR delivery_pincode = 'null' OR delivery_pincode LIKE '%*%'
      OR upper(delivery_pincode) LIKE '%XXX%') AS ud
  FROM order_feed
)
SELECT seller_np_name, count(*) AS rows, count(*) FILTER (WHERE us) AS undefined_seller,
  count(*) FILTER (WHERE ud) AS undefined_delivery,
  CAST(count(*) FILTER (WHERE us OR ud) AS DOUBLE) / count(*) AS undefined_share
FROM f GROUP BY ALL
