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
v AS (SELECT venue, CAST(count(*) AS BIGINT) AS order_count FROM cur WHERE venue IS NOT NULL GROUP BY venue),
by_name AS (SELECT location_name, count(DISTINCT location_id) AS n_ids, min(location_id) AS id FROM locations GROUP BY location_name),
by_key AS (SELECT lower(replace(replace(replace(location_name, '@', ''), ' ', ''), 'é', 'e')) AS k, count(DISTINCT location_name) AS n_names,
                  count(DISTINCT location_id) AS n_ids, min(location_id) AS id FROM locations GROUP BY 1),
j AS (
  SELECT v.venue, v.order_count, n.n_ids AS name_ids, n.id AS name_id,
         (SELECT min(location_id) FROM locations WHERE location_id = trim(v.venue)) AS id_match,
         k.n_names AS key_names, k.n_ids AS key_ids, k.id AS key_id
  FROM v LEFT JOIN by_name n ON n.location_name = v.venue
         LEFT JOIN by_key k ON k.k = lower(replace(replace(replace(v.venue, '@', ''), ' ', ''), 'é', 'e')))
SELECT venue, order_count,
       CASE WHEN name_ids IS NOT NULL THEN 'EXACT' WHEN id_match IS NOT NULL THEN 'ID'
            WHEN key_names = 1 THEN 'KEY' WHEN key_names > 1 THEN 'AMBIGUOUS' ELSE 'NONE' END AS match_type,
       CASE WHEN name_ids IS NOT NULL THEN CASE WHEN name_ids = 1 THEN name_id END
            WHEN id_match IS NOT NULL THEN id_match
            WHEN key_names = 1 THEN CASE WHEN key_ids = 1 THEN key_id END END AS location_id
FROM j
