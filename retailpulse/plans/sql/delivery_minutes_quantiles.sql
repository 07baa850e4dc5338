-- Per category: delivered rows with a duration and the exact 0.5 and 0.9 quantiles of minutes
-- (smallest value with at least q * n rows at or below it).
WITH r AS (SELECT category, min_diff, row_number() OVER (PARTITION BY category ORDER BY min_diff) AS pos,
             count(*) OVER (PARTITION BY category) AS n
           FROM order_history WHERE network_order_status = 'Delivered' AND min_diff IS NOT NULL)
SELECT category, max(n) AS n,
  max(CASE WHEN pos = greatest(ceil(0.5 * n), 1) THEN min_diff END) AS p50,
  max(CASE WHEN pos = greatest(ceil(0.9 * n), 1) THEN min_diff END) AS p90
FROM r GROUP BY category
