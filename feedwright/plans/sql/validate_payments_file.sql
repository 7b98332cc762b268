WITH s AS (
  SELECT source_file, count(*) AS n, count(*) FILTER (WHERE type IS NULL) AS missing_type,
         count(*) FILTER (WHERE data.object.amount IS NULL OR data.object.amount <= 100) AS bad_amounts,
         count(*) FILTER (WHERE id IS NULL) AS null_ids
  FROM payment_events GROUP BY source_file),
l AS (SELECT file_name AS source_file FROM landing_files WHERE feed = 'payment_events')
SELECT l.source_file, CAST(coalesce(n, 0) AS BIGINT) AS event_count, CAST(coalesce(missing_type, 0) AS BIGINT) AS missing_type,
       CAST(coalesce(bad_amounts, 0) AS BIGINT) AS bad_amounts,
       coalesce(n, 0) > 0 AND coalesce(null_ids, 0) = 0 AND coalesce(missing_type, 0) = 0 AND coalesce(bad_amounts, 0) = 0 AS passed
FROM l LEFT JOIN s USING (source_file)
