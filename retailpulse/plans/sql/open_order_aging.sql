-- Per seller app: open orders at the latest stored update time, past promise, and oldest creation.
WITH t AS (SELECT max(updated_at) AS as_of FROM order_history)
SELECT seller_np, count(*) AS open_orders, count(*) FILTER (WHERE promised_time < t.as_of) AS past_promise,
  count(*) FILTER (WHERE epoch_us(t.as_of) - epoch_us(promised_time) > 86400000000) AS past_promise_24h,
  min(created_at) AS oldest_created
FROM order_history, t
WHERE network_order_status = 'In Process' AND no_key = 1
GROUP BY seller_np
