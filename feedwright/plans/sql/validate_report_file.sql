WITH s AS (
  SELECT source_file, max(line_no) AS line_count,
         bool_or(line_no = 1 AND contains(line, 'Report')) AS t, bool_or(line_no = 3 AND contains(line, 'Plan ID')) AS h
  FROM swipe_report_lines GROUP BY source_file),
l AS (SELECT file_name AS source_file FROM landing_files WHERE feed = 'plan_swipes')
SELECT l.source_file, CAST(coalesce(line_count, 0) AS BIGINT) AS line_count, CAST(coalesce(line_count, 0) - 5 AS BIGINT) AS data_lines,
       coalesce(t, false) AS title_has_report, coalesce(h, false) AS header_has_plan_id,
       coalesce(line_count, 0) > 5 AND coalesce(t, false) AND coalesce(h, false) AS passed
FROM l LEFT JOIN s USING (source_file)
