-- Cleansed delivery pincodes of the order feed that the pincode lookup does not know.
WITH f AS (SELECT CASE WHEN delivery_pincode IS NULL OR delivery_pincode = '' OR delivery_pincode = 'null'
                         OR delivery_pincode LIKE '%*%' OR upper(delivery_pincode) LIKE '%XXX%' THEN 'Undefined'
                       ELSE delivery_pincode END AS delivery_pincode FROM order_feed)
SELECT delivery_pincode, count(*) AS rows FROM f
WHERE delivery_pincode <> 'Undefined'
  AND delivery_pincode NOT IN (SELECT pincode FROM {lookup_pincode} l WHERE pincode IS NOT NULL)
GROUP BY delivery_pincode
