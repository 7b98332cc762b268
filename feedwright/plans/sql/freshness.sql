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
lines AS (
  SELECT DISTINCT source_file, line_no, regexp_replace(line, '\r$', '') AS text FROM swipe_report_lines
),
meta AS (
  SELECT source_file,
         max(CASE WHEN line_no = 1 THEN text END) AS title,
         max(CASE WHEN line_no = 3 THEN text END) AS header_line
  FROM lines GROUP BY source_file
),
dated AS (
  SELECT source_file,
         CAST(try_strptime(split_part(trim(trim(title), '"'), ' - ', 2), '%B %d, %Y') AS DATE) AS title_date,
         CASE WHEN regexp_full_match(replace(array_to_string(string_split((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), '_')[-3:], '_'), '_', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(replace(array_to_string(string_split((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), '_')[-3:], '_'), '_', '-') AS DATE) END AS file_name_date,
         list_transform(regexp_extract_all(header_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS header
  FROM meta
),
data AS (
  SELECT l.source_file, l.line_no, list_transform(regexp_extract_all(l.text || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS cells, d.header,
         coalesce(d.title_date, d.file_name_date) AS report_date
  FROM lines l JOIN dated d USING (source_file)
  WHERE l.line_no >= 4 AND l.text <> ''
),
mapped AS (
  SELECT report_date,
         CASE WHEN list_position(header, 'Plan ID') > 0 THEN cells[list_position(header, 'Plan ID')] END AS plan_id,
         CASE WHEN list_position(header, 'Plan Name') > 0 THEN cells[list_position(header, 'Plan Name')] END AS plan_name,
         CASE WHEN list_position(header, 'Swipes') > 0 THEN cells[list_position(header, 'Swipes')] END AS swipes,
         source_file, line_no
  FROM data WHERE report_date IS NOT NULL
),
swipe_rows AS (
  SELECT * FROM mapped
  WHERE coalesce(regexp_matches(plan_id, '\S') AND NOT contains(plan_id, 'Total'), false)
),
l AS (
  SELECT 'retail_orders' AS table_name, max(CASE WHEN regexp_full_match(trim(order_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_CAST(substr(trim(order_date), 7, 4) || '-' || substr(trim(order_date), 1, 2) || '-' || substr(trim(order_date), 4, 2) AS DATE) WHEN regexp_full_match(trim(order_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN TRY_CAST(substr(trim(order_date), 7, 4) || '-' || substr(trim(order_date), 1, 2) || '-' || substr(trim(order_date), 4, 2) AS DATE) WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(order_date) AS DATE) END) AS latest_date FROM cur
  UNION ALL SELECT 'kiosk_sales', max(CAST(CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN CAST(TRY_CAST(timestamp AS TIMESTAMPTZ) AS TIMESTAMP) END AS DATE)) FROM kiosk_sales
  UNION ALL SELECT 'payment_events', max(CAST(to_timestamp(created) AS DATE)) FROM payment_events
  UNION ALL SELECT 'plan_swipes', max(report_date) FROM swipe_rows)
SELECT table_name, latest_date, current_date AS today, CAST(current_date - latest_date AS INTEGER) AS days_behind FROM l
