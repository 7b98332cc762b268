WITH lines AS (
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
  SELECT l.source_file, l.line_no, list_transform(list_transform(regexp_extract_all(l.text || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END), lambda x: NULLIF(x, '')) AS cells, d.header
  FROM lines l JOIN dated d USING (source_file)
  WHERE l.line_no >= 4 AND l.text <> ''),
mapped AS (
  SELECT source_file, CAST(line_no AS INTEGER) AS line_no,
         CASE WHEN list_position(header, 'Date') > 0 THEN cells[list_position(header, 'Date')] END AS date_cell,
         CASE WHEN list_position(header, 'Plan ID') > 0 THEN cells[list_position(header, 'Plan ID')] END AS plan_id,
         CASE WHEN list_position(header, 'Plan Name') > 0 THEN cells[list_position(header, 'Plan Name')] END AS plan_name,
         CASE WHEN list_position(header, 'Swipes') > 0 THEN cells[list_position(header, 'Swipes')] END AS swipes
  FROM data),
kept AS (SELECT * FROM mapped WHERE NOT coalesce(contains(lower(plan_id), 'total'), false)),
dated_files AS (SELECT DISTINCT source_file FROM mapped WHERE date_cell IS NOT NULL)
SELECT source_file, line_no,
       CASE WHEN source_file IN (SELECT source_file FROM dated_files) THEN date_cell ELSE replace(array_to_string(string_split((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), '_')[-3:], '_'), '_', '-') END AS date_text,
       plan_id, plan_name, swipes
FROM kept
