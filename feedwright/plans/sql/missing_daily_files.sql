WITH span AS (SELECT min(CASE WHEN regexp_full_match(replace(array_to_string(string_split((CASE WHEN regexp_extract(file_name, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(file_name, '([^/]*)$', 1) END), '_')[-3:], '_'), '_', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(replace(array_to_string(string_split((CASE WHEN regexp_extract(file_name, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(file_name, '([^/]*)$', 1) END), '_')[-3:], '_'), '_', '-') AS DATE) END) AS lo, max(CASE WHEN regexp_full_match(replace(array_to_string(string_split((CASE WHEN regexp_extract(file_name, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(file_name, '([^/]*)$', 1) END), '_')[-3:], '_'), '_', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(replace(array_to_string(string_split((CASE WHEN regexp_extract(file_name, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(file_name, '([^/]*)$', 1) END), '_')[-3:], '_'), '_', '-') AS DATE) END) AS hi FROM landing_files),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS file_date FROM span),
subjects AS (
  SELECT DISTINCT 'kiosk_sales' AS feed, campus_code AS subject, 'kiosk_sales_' AS prefix, '.json' AS ext FROM locations
  UNION ALL SELECT DISTINCT 'payment_events', campus_code, 'payment_events_', '.json' FROM locations
  UNION ALL SELECT DISTINCT 'plan_swipes', location_id, 'dining_hall_swipes_', '.csv' FROM locations WHERE category = 'Dining Hall'),
expected AS (SELECT feed, subject, file_date, prefix || subject || '_' || strftime(file_date, '%Y_%m_%d') || ext AS file_name FROM subjects, days)
SELECT e.feed, e.subject, e.file_date, CASE WHEN l.file_name IS NULL THEN 'MISSING' ELSE 'EMPTY' END AS status
FROM expected e LEFT JOIN landing_files l USING (file_name)
WHERE l.file_name IS NULL OR l.size_bytes = 0
