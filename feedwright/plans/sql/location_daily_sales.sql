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
v AS (SELECT venue FROM cur WHERE venue IS NOT NULL GROUP BY venue),
by_name AS (SELECT location_name, count(DISTINCT location_id) AS n_ids, min(location_id) AS id FROM locations GROUP BY location_name),
by_key AS (SELECT lower(replace(replace(replace(location_name, '@', ''), ' ', ''), 'é', 'e')) AS k, count(DISTINCT location_name) AS n_names,
                  count(DISTINCT location_id) AS n_ids, min(location_id) AS id FROM locations GROUP BY 1),
m AS (
  SELECT v.venue,
         CASE WHEN n.n_ids IS NOT NULL THEN CASE WHEN n.n_ids = 1 THEN n.id END
              WHEN (SELECT min(location_id) FROM locations WHERE location_id = trim(v.venue)) IS NOT NULL
                   THEN (SELECT min(location_id) FROM locations WHERE location_id = trim(v.venue))
              WHEN k.n_names = 1 THEN CASE WHEN k.n_ids = 1 THEN k.id END END AS location_id
  FROM v LEFT JOIN by_name n ON n.location_name = v.venue LEFT JOIN by_key k ON k.k = lower(replace(replace(replace(v.venue, '@', ''), ' ', ''), 'é', 'e'))),
r AS (SELECT m.location_id, CASE WHEN regexp_full_match(trim(cur.order_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_CAST(substr(trim(cur.order_date), 7, 4) || '-' || substr(trim(cur.order_date), 1, 2) || '-' || substr(trim(cur.order_date), 4, 2) AS DATE) WHEN regexp_full_match(trim(cur.order_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN TRY_CAST(substr(trim(cur.order_date), 7, 4) || '-' || substr(trim(cur.order_date), 1, 2) || '-' || substr(trim(cur.order_date), 4, 2) AS DATE) WHEN regexp_full_match(trim(cur.order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(cur.order_date) AS DATE) END AS date, CASE WHEN regexp_full_match(trim(replace(replace(cur.total, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(replace(replace(cur.total, '$', ''), ',', '')) AS DECIMAL(18,2)) END AS amount
      FROM cur LEFT JOIN m ON m.venue = cur.venue),
g AS (SELECT location_id, date, CAST(count(*) AS BIGINT) AS order_rows, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
      FROM r WHERE date IS NOT NULL GROUP BY location_id, date),
names AS (SELECT location_id, min(location_name) AS location_name, min(category) AS category FROM locations GROUP BY location_id)
SELECT g.location_id, names.location_name, names.category, g.date, g.order_rows, g.revenue
FROM g LEFT JOIN names ON names.location_id = g.location_id
