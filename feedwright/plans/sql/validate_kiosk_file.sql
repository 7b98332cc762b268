WITH s AS (
  SELECT source_file, count(*) AS n, count(*) FILTER (WHERE venue_name IS NULL OR venue_name = '') AS empty_venue,
         count(*) FILTER (WHERE timestamp IS NULL OR NOT ends_with(timestamp, 'Z')) AS non_utc,
         count(*) FILTER (WHERE transaction_id IS NULL) AS null_ids
  FROM kiosk_sales GROUP BY source_file),
l AS (SELECT file_name AS source_file FROM landing_files WHERE feed = 'kiosk_sales'),
j AS (SELECT l.source_file, coalesce(n, 0) AS n, coalesce(empty_venue, 0) AS empty_venue, coalesce(non_utc, 0) AS non_utc,
             coalesce(null_ids, 0) AS null_ids FROM l LEFT JOIN s USING (source_file))
SELECT source_file, CAST(n AS BIGINT) AS record_count, CAST(empty_venue AS BIGINT) AS empty_venue,
       CASE WHEN (n) > 0 THEN CAST((((empty_venue) * 20000 + (n)) // (2 * (n))) AS DOUBLE) / 100 END AS pct_empty_venue, CAST(non_utc AS BIGINT) AS non_utc_timestamps,
       n > 0 AND null_ids = 0 AND non_utc = 0 AS passed
FROM j
