WITH d AS (
  SELECT location_id, sale_date, coalesce(sum(amount), 0) AS revenue
  FROM {unified_sales} WHERE location_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
SELECT a.location_id, a.sale_date, CAST(a.revenue AS DECIMAL(18,2)) AS revenue,
  CAST(sum(b.revenue) FILTER (a.sale_date - b.sale_date <= 6) AS DECIMAL(18,2)) AS revenue_7d,
  CAST(coalesce(sum(b.revenue) FILTER (a.sale_date - b.sale_date >= 7), 0) AS DECIMAL(18,2)) AS previous_7d
FROM d a JOIN d b ON a.location_id = b.location_id AND a.sale_date - b.sale_date BETWEEN 0 AND 13
GROUP BY ALL
