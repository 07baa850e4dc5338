-- The 20 busiest pick-up to delivery pincode routes by shipments.
WITH s AS ({logistics_shipments}),
c AS (SELECT DISTINCT bpp_id, order_id, transaction_id,
        CASE WHEN pick_up_pincode IS NULL OR pick_up_pincode = '' OR pick_up_pincode = 'null' OR pick_up_pincode LIKE '%*%'
               OR pick_up_pincode LIKE '%XXX%' THEN 'Undefined' ELSE pick_up_pincode END AS p,
        CASE WHEN delivery_pincode IS NULL OR delivery_pincode = '' OR delivery_pincode = 'null' OR delivery_pincode LIKE '%*%'
               OR upper(delivery_pincode) LIKE '%XXX%' THEN 'Undefined' ELSE delivery_pincode END AS q
      FROM s),
r AS (SELECT p, q, count(*) AS shipments FROM c WHERE p <> 'Undefined' AND q <> 'Undefined' GROUP BY p, q)
SELECT CAST(row_number() OVER (ORDER BY shipments DESC, p, q) AS INTEGER) AS rank, p AS pick_up_pincode, q AS delivery_pincode, shipments
FROM r QUALIFY rank <= 20
