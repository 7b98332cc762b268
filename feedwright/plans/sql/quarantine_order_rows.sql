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
rep AS (SELECT source_file, order_id FROM cur GROUP BY source_file, order_id HAVING count(*) > 1),
c AS (
  SELECT cur.*, [
    CASE WHEN CASE WHEN regexp_full_match(trim(cur.order_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_CAST(substr(trim(cur.order_date), 7, 4) || '-' || substr(trim(cur.order_date), 1, 2) || '-' || substr(trim(cur.order_date), 4, 2) AS DATE) WHEN regexp_full_match(trim(cur.order_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN TRY_CAST(substr(trim(cur.order_date), 7, 4) || '-' || substr(trim(cur.order_date), 1, 2) || '-' || substr(trim(cur.order_date), 4, 2) AS DATE) WHEN regexp_full_match(trim(cur.order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(cur.order_date) AS DATE) END IS NULL THEN 'bad_date' END,
    CASE WHEN CASE WHEN regexp_full_match(trim(replace(replace(cur.total, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(replace(replace(cur.total, '$', ''), ',', '')) AS DECIMAL(18,2)) END IS NULL THEN 'bad_amount' END,
    CASE WHEN cur.venue IS NULL OR NOT regexp_matches(cur.venue, '\S') THEN 'missing_venue' END,
    CASE WHEN rep.order_id IS NOT NULL THEN 'repeated_order_id' END] AS reasons
  FROM cur LEFT JOIN rep ON rep.source_file = cur.source_file AND rep.order_id = cur.order_id)
SELECT order_id, source_file, reason, order_date, venue, total
FROM (SELECT *, unnest(reasons) AS reason FROM c) WHERE reason IS NOT NULL
