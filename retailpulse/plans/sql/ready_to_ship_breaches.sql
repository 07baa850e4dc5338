-- Per seller app: shipments made ready to ship after the promised ready-to-ship time.
WITH s AS ({logistics_shipments}),
per AS (SELECT max(bap_id) AS bap_id, max(rts_tat) AS promise, max(ready) AS actual FROM s GROUP BY bpp_id, order_id, transaction_id)
SELECT bap_id, count(*) AS measured, count(*) FILTER (WHERE actual > promise) AS late,
  avg((epoch_us(actual) - epoch_us(promise)) / 60000000.0) FILTER (WHERE actual > promise) AS avg_late_minutes
FROM per WHERE promise IS NOT NULL AND actual IS NOT NULL GROUP BY bap_id
