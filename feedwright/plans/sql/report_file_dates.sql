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
)
SELECT source_file, title_date, file_name_date, coalesce(title_date, file_name_date) AS report_date,
       CASE WHEN title_date IS NOT NULL THEN 'title' WHEN file_name_date IS NOT NULL THEN 'file_name' ELSE 'none' END AS date_source
FROM dated
