WITH once AS (SELECT transaction_id::VARCHAR AS sale_id, min(ts) AS ts FROM {stage_kiosk_sales} GROUP BY ALL),
s AS (
  SELECT location_id, sale_id, ts, amount FROM once JOIN {unified_sales} u USING (sale_id)
  WHERE source = 'kiosk' AND ts IS NOT NULL AND location_id IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM s WINDOW w AS (PARTITION BY location_id ORDER BY ts, sale_id)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY location_id ORDER BY ts, sale_id ROWS UNBOUNDED PRECEDING) AS period FROM marked)
SELECT location_id, min(ts) AS period_start, max(ts) AS period_end, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM numbered GROUP BY location_id, period
