WITH o AS (
  SELECT DISTINCT order_id, source_file,
    TRY_CAST(replace(regexp_extract(source_file, '_([0-9]{4}_[0-9]{2}_[0-9]{2})[.][^.]*$', 1), '_', '-') AS DATE) AS day
  FROM retail_orders),
n AS (SELECT *, dense_rank() OVER (ORDER BY day NULLS FIRST) AS k FROM o),
f AS (SELECT *, min(k) OVER (PARTITION BY order_id) AS first FROM n)
SELECT a.day AS snapshot_date, count(DISTINCT source_file) AS files,
  count(DISTINCT order_id) FILTER (k = first) AS inserted, count(DISTINCT order_id) FILTER (k > first) AS replaced,
  (SELECT count(DISTINCT order_id) FROM n WHERE n.k <= a.k) AS orders_total
FROM f a GROUP BY a.day, a.k
