-- Confirmed rows of identified shipments, times parsed (shared by the shipment reports).
SELECT bpp_id, order_id, transaction_id, bap_id, fulfillment_status, latest_order_status, cancellation_code,
  network_retail_order_category, cod_order, motorable_distance, pick_up_pincode, delivery_pincode,
  CAST(try_strptime(order_created_at, '%Y-%m-%dT%H:%M:%S') AS DATE) AS order_date,
  try_strptime(pickup_tat, '%Y-%m-%dT%H:%M:%S') AS pickup_tat,
  try_strptime(rts_tat, '%Y-%m-%dT%H:%M:%S') AS rts_tat,
  try_strptime(f_ready_to_ship_at_date, '%Y-%m-%dT%H:%M:%S') AS ready,
  coalesce(try_strptime(f_order_picked_up_date_from_fulfillment, '%Y-%m-%dT%H:%M:%S'),
           try_strptime(f_order_picked_up_date, '%Y-%m-%dT%H:%M:%S'),
           try_strptime(f_out_for_delivery_since_date, '%Y-%m-%dT%H:%M:%S')) AS picked,
  coalesce(try_strptime(f_at_delivery_from_date, '%Y-%m-%dT%H:%M:%S'),
           try_strptime(o_completed_on_date, '%Y-%m-%dT%H:%M:%S'),
           try_strptime(f_order_delivered_at_date, '%Y-%m-%dT%H:%M:%S')) AS delivered
FROM logistics_feed
WHERE NOT coalesce(upper(on_confirm_sync_response) = 'NACK', false) AND on_confirm_error_code IS NULL
  AND bpp_id IS NOT NULL AND order_id IS NOT NULL AND transaction_id IS NOT NULL
