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
cur AS (SELECT * FROM retail_orders WHERE source_file IN (SELECT source_file FROM newest))
SELECT 'retail_orders' AS feed,
       CASE WHEN (count(*)) > 0 THEN CAST((((count(*) FILTER (WHERE order_id IS NOT NULL AND order_id <> '')) * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS completeness,
       CASE WHEN (count(*)) > 0 THEN CAST((((count(DISTINCT order_id)) * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS uniqueness,
       CASE WHEN (count(*)) > 0 THEN CAST((((count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(replace(replace(total, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(replace(replace(total, '$', ''), ',', '')) AS DECIMAL(18,2)) END IS NOT NULL)) * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS validity,
       CAST(current_date - max(CASE WHEN regexp_full_match(trim(order_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_CAST(substr(trim(order_date), 7, 4) || '-' || substr(trim(order_date), 1, 2) || '-' || substr(trim(order_date), 4, 2) AS DATE) WHEN regexp_full_match(trim(order_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN TRY_CAST(substr(trim(order_date), 7, 4) || '-' || substr(trim(order_date), 1, 2) || '-' || substr(trim(order_date), 4, 2) AS DATE) WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(order_date) AS DATE) END) AS INTEGER) AS days_behind
FROM cur
UNION ALL
SELECT 'kiosk_sales', CASE WHEN (count(*)) > 0 THEN CAST((((count(*) FILTER (WHERE transaction_id IS NOT NULL)) * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END,
       CASE WHEN (count(*)) > 0 THEN CAST((((count(DISTINCT transaction_id)) * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END,
       CASE WHEN (count(*)) > 0 THEN CAST((((count(*) FILTER (WHERE CASE WHEN regexp_full_match(total, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(total AS DECIMAL(18,2)) END IS NOT NULL)) * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END,
       CAST(current_date - max(CAST(CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN CAST(TRY_CAST(timestamp AS TIMESTAMPTZ) AS TIMESTAMP) END AS DATE)) AS INTEGER)
FROM kiosk_sales
UNION ALL
SELECT 'payment_events', CASE WHEN (count(*)) > 0 THEN CAST((((count(*) FILTER (WHERE id IS NOT NULL AND id <> '')) * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END,
       CASE WHEN (count(*)) > 0 THEN CAST((((count(DISTINCT id)) * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END,
       CASE WHEN (count(*)) > 0 THEN CAST((((count(*) FILTER (WHERE data.object.amount > 0)) * 20000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END,
       CAST(current_date - max(CAST(to_timestamp(created) AS DATE)) AS INTEGER)
FROM payment_events
