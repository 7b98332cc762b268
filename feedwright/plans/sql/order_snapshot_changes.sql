WITH r AS (
  SELECT regexp_extract(source_file, '^retail_orders_(.+)_[0-9]{4}_[0-9]{2}_[0-9]{2}[.][^.]*$', 1) AS campus_code,
    TRY_CAST(replace(regexp_extract(source_file, '_([0-9]{4}_[0-9]{2}_[0-9]{2})[.][^.]*$', 1), '_', '-') AS DATE) AS day,
    order_id, trim(replace(replace(total, '$', ''), ',', '')) AS t
  FROM retail_orders),
s AS (
  SELECT campus_code, day, order_id,
    max(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(t AS DECIMAL(18,2)) END) AS amount
  FROM r WHERE day IS NOT NULL GROUP BY ALL),
days AS (SELECT campus_code, day, lag(day) OVER (PARTITION BY campus_code ORDER BY day) AS before FROM (SELECT DISTINCT campus_code, day FROM s)),
now AS (SELECT d.campus_code, d.day, s.order_id, s.amount FROM days d JOIN s USING (campus_code, day) WHERE before IS NOT NULL),
was AS (SELECT d.campus_code, d.day, s.order_id, s.amount FROM days d JOIN s ON s.campus_code = d.campus_code AND s.day = d.before)
SELECT coalesce(n.campus_code, w.campus_code) AS campus_code, coalesce(n.day, w.day) AS snapshot_date,
  coalesce(n.order_id, w.order_id) AS order_id,
  CASE WHEN w.order_id IS NULL THEN 'ADDED' WHEN n.order_id IS NULL THEN 'REMOVED' ELSE 'RESTATED' END AS change,
  w.amount AS old_amount, n.amount AS new_amount
FROM now n FULL JOIN was w ON n.campus_code = w.campus_code AND n.day = w.day AND n.order_id = w.order_id
WHERE n.order_id IS NULL OR w.order_id IS NULL OR n.amount IS DISTINCT FROM w.amount
