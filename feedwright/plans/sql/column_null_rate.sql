WITH files AS (
  SELECT source_file,
         CASE WHEN starts_with((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), 'retail_orders_') AND len(string_split(substr((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), 15), '_')) >= 4 THEN NULLIF(array_to_string(string_split(substr((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), 15), '_')[1:len(string_split(substr((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), 15), '_')) - 3], '_'), '') END AS campus_code,
         CASE WHEN regexp_full_match(replace(array_to_string(string_split((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), '_')[-3:], '_'), '_', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(replace(array_to_string(string_split((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), '_')[-3:], '_'), '_', '-') AS DATE) END AS snapshot_date
  FROM (SELECT DISTINCT source_file FROM retail_orders)
),
newest AS (
  SELECT source_file FROM (
    SELECT source_file,
           row_number() OVER (PARTITION BY campus_code ORDER BY snapshot_date DESC NULLS LAST, source_file DESC) AS rn
    FROM files)
  WHERE rn = 1
),
cur AS (SELECT * FROM retail_orders WHERE source_file IN (SELECT source_file FROM newest)),
n AS (
  SELECT 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count FROM cur
  UNION ALL SELECT 'order_date' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_count FROM cur
  UNION ALL SELECT 'venue' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE venue IS NULL) AS BIGINT) AS null_count FROM cur
  UNION ALL SELECT 'total' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE total IS NULL) AS BIGINT) AS null_count FROM cur
  UNION ALL SELECT 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count FROM cur
  UNION ALL SELECT 'meal_plan_id' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE meal_plan_id IS NULL) AS BIGINT) AS null_count FROM cur
  UNION ALL SELECT 'source_file' AS column_name, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE source_file IS NULL) AS BIGINT) AS null_count FROM cur)
SELECT column_name, total, null_count, CASE WHEN (total) > 0 THEN CAST((((null_count) * 20000 + (total)) // (2 * (total))) AS DOUBLE) / 100 END AS pct_null FROM n
