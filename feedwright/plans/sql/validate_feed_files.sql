WITH o AS (
  SELECT source_file, count(*) AS n, count(DISTINCT order_id) AS d, count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(order_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_CAST(substr(trim(order_date), 7, 4) || '-' || substr(trim(order_date), 1, 2) || '-' || substr(trim(order_date), 4, 2) AS DATE) WHEN regexp_full_match(trim(order_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN TRY_CAST(substr(trim(order_date), 7, 4) || '-' || substr(trim(order_date), 1, 2) || '-' || substr(trim(order_date), 4, 2) AS DATE) WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(order_date) AS DATE) END IS NULL) AS bad
  FROM retail_orders GROUP BY source_file),
k AS (
  SELECT source_file, count(*) AS n, count(*) FILTER (WHERE transaction_id IS NULL) AS null_ids,
         count(*) FILTER (WHERE timestamp IS NULL OR NOT ends_with(timestamp, 'Z')) AS non_utc
  FROM kiosk_sales GROUP BY source_file),
p AS (
  SELECT source_file, count(*) AS n, count(*) FILTER (WHERE type IS NULL) AS mt,
         count(*) FILTER (WHERE data.object.amount IS NULL OR data.object.amount <= 100) AS ba
  FROM payment_events GROUP BY source_file),
r AS (
  SELECT source_file, max(line_no) AS n, bool_or(line_no = 1 AND contains(line, 'Report')) AS t,
         bool_or(line_no = 3 AND contains(line, 'Plan ID')) AS h
  FROM swipe_report_lines GROUP BY source_file),
lf AS (SELECT file_name AS source_file, feed FROM landing_files),
checks AS (
  SELECT 'retail_orders' AS feed, lf.source_file, c.check_name, coalesce(o.n, 0) > 0 AND c.holds AS passed, CAST(c.failing AS BIGINT) AS failing_rows
  FROM lf LEFT JOIN o USING (source_file),
       LATERAL (VALUES ('has_rows', true, 0), ('unique_order_ids', coalesce(o.d, 0) = coalesce(o.n, 0), coalesce(o.n, 0) - coalesce(o.d, 0)),
                       ('dates_parse', coalesce(o.bad, 0) = 0, coalesce(o.bad, 0))) AS c(check_name, holds, failing)
  WHERE lf.feed = 'retail_orders'
  UNION ALL
  SELECT 'kiosk_sales', lf.source_file, c.check_name, coalesce(k.n, 0) > 0 AND c.holds, CAST(c.failing AS BIGINT)
  FROM lf LEFT JOIN k USING (source_file),
       LATERAL (VALUES ('has_rows', true, 0), ('has_transaction_id', coalesce(k.null_ids, 0) = 0, coalesce(k.null_ids, 0)),
                       ('timestamp_utc', coalesce(k.non_utc, 0) = 0, coalesce(k.non_utc, 0))) AS c(check_name, holds, failing)
  WHERE lf.feed = 'kiosk_sales'
  UNION ALL
  SELECT 'payment_events', lf.source_file, c.check_name, coalesce(p.n, 0) > 0 AND c.holds, CAST(c.failing AS BIGINT)
  FROM lf LEFT JOIN p USING (source_file),
       LATERAL (VALUES ('has_rows', true, 0), ('has_type', coalesce(p.mt, 0) = 0, coalesce(p.mt, 0)),
                       ('amount_above_100', coalesce(p.ba, 0) = 0, coalesce(p.ba, 0))) AS c(check_name, holds, failing)
  WHERE lf.feed = 'payment_events'
  UNION ALL
  SELECT 'plan_swipes', lf.source_file, c.check_name, coalesce(r.n, 0) > 0 AND c.holds, CAST(0 AS BIGINT)
  FROM lf LEFT JOIN r USING (source_file),
       LATERAL (VALUES ('has_lines', true), ('title_has_report', coalesce(r.t, false)), ('header_has_plan_id', coalesce(r.h, false)),
                       ('more_than_5_lines', coalesce(r.n, 0) > 5)) AS c(check_name, holds)
  WHERE lf.feed = 'plan_swipes')
SELECT feed, source_file, check_name, passed, failing_rows FROM checks
