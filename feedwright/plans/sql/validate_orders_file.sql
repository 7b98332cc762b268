WITH s AS (
  SELECT source_file, count(*) AS row_count, count(DISTINCT order_id) AS distinct_order_ids,
         count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(order_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_CAST(substr(trim(order_date), 7, 4) || '-' || substr(trim(order_date), 1, 2) || '-' || substr(trim(order_date), 4, 2) AS DATE) WHEN regexp_full_match(trim(order_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN TRY_CAST(substr(trim(order_date), 7, 4) || '-' || substr(trim(order_date), 1, 2) || '-' || substr(trim(order_date), 4, 2) AS DATE) WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(order_date) AS DATE) END IS NULL) AS bad_dates,
         count(*) FILTER (WHERE total IS NULL OR total = '') AS missing_totals
  FROM retail_orders GROUP BY source_file),
l AS (SELECT file_name AS source_file FROM landing_files WHERE feed = 'retail_orders')
SELECT l.source_file, CAST(coalesce(row_count, 0) AS BIGINT) AS row_count, CAST(coalesce(distinct_order_ids, 0) AS BIGINT) AS distinct_order_ids,
       CAST(coalesce(bad_dates, 0) AS BIGINT) AS bad_dates, CAST(coalesce(missing_totals, 0) AS BIGINT) AS missing_totals,
       coalesce(row_count, 0) > 0 AND coalesce(distinct_order_ids, 0) = coalesce(row_count, 0) AND coalesce(bad_dates, 0) = 0 AS passed
FROM l LEFT JOIN s USING (source_file)
