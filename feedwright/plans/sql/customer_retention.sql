WITH o AS (
  SELECT regexp_extract(source_file, '^retail_orders_(.+)_[0-9]{4}_[0-9]{2}_[0-9]{2}[.][^.]*$', 1) AS campus_code, customer_id,
    order_date - CAST((isodow(order_date) + 3) % 7 AS INTEGER) AS week
  FROM {stage_orders}
  WHERE customer_id IS NOT NULL AND order_date >= DATE '2020-01-01'
    AND order_date <= TRY_CAST(replace(regexp_extract(source_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})[.][^.]*$', 1), '_', '-') AS DATE)),
first AS (SELECT campus_code, customer_id, min(week) AS cohort_week FROM o GROUP BY ALL),
sizes AS (SELECT campus_code, cohort_week, count(*) AS cohort_size FROM first GROUP BY ALL),
active AS (
  SELECT campus_code, cohort_week, week, count(DISTINCT customer_id) AS customers
  FROM o JOIN first USING (campus_code, customer_id) GROUP BY ALL)
SELECT campus_code, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_size, customers,
  100.0 * customers / cohort_size AS retention_pct
FROM active JOIN sizes USING (campus_code, cohort_week)
