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
rep AS (SELECT order_id FROM cur WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1),
p AS (SELECT data.object.metadata.order_id AS order_id FROM payment_events WHERE data.object.metadata.order_id IS NOT NULL)
SELECT CASE WHEN ((SELECT count(*) FROM cur)) > 0 THEN CAST(((((SELECT count(*) FROM cur WHERE venue IN (SELECT location_name FROM locations))) * 20000 + ((SELECT count(*) FROM cur))) // (2 * ((SELECT count(*) FROM cur)))) AS DOUBLE) / 100 END AS venue_match_rate,
       CASE WHEN ((SELECT count(*) FROM kiosk_sales)) > 0 THEN CAST(((((SELECT count(*) FROM kiosk_sales WHERE kiosk_id IN (SELECT location_id FROM locations))) * 20000 + ((SELECT count(*) FROM kiosk_sales))) // (2 * ((SELECT count(*) FROM kiosk_sales)))) AS DOUBLE) / 100 END AS kiosk_map_rate,
       CASE WHEN ((SELECT count(*) FROM cur)) > 0 THEN CAST(((((SELECT count(*) FROM cur WHERE order_id IN (SELECT order_id FROM rep))) * 20000 + ((SELECT count(*) FROM cur))) // (2 * ((SELECT count(*) FROM cur)))) AS DOUBLE) / 100 END AS duplicate_order_rate,
       CASE WHEN ((SELECT count(*) FROM p)) > 0 THEN CAST(((((SELECT count(*) FROM p WHERE order_id IN (SELECT order_id FROM cur WHERE order_id IS NOT NULL))) * 20000 + ((SELECT count(*) FROM p))) // (2 * ((SELECT count(*) FROM p)))) AS DOUBLE) / 100 END AS payment_order_match_rate
