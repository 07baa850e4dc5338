-- Per logistics provider: shipments picked up after the promised pickup time, and the mean delay.
WITH s AS ({logistics_shipments}),
per AS (SELECT bpp_id, order_id, transaction_id, max(pickup_tat) AS promise, max(picked) AS actual FROM s GROUP BY ALL)
SELECT bpp_id, count(*) AS measured, count(*) FILTER (WHERE actual > promise) AS late,
  avg((epoch_us(actual) - epoch_us(promise)) / 60000000.0) FILTER (WHERE actual > promise) AS avg_late_minutes
FROM per WHERE promise IS NOT NULL AND actual IS NOT NULL GROUP BY bpp_id
