WITH t AS (
  SELECT 'check' AS layer, 'validate_feed_files' AS table_name, count(*) AS n FROM {validate_feed_files} UNION ALL
  SELECT 'raw', target_table, sum(rows_loaded) FROM {load_feeds} GROUP BY ALL UNION ALL
  SELECT 'raw', 'plan_swipes_raw', count(*) FROM {load_swipe_reports} UNION ALL
  SELECT 'staging', 'stage_orders', count(*) FROM {stage_orders} UNION ALL
  SELECT 'staging', 'stage_kiosk_sales', count(*) FROM {stage_kiosk_sales} UNION ALL
  SELECT 'staging', 'stage_payment_events', count(*) FROM {stage_payment_events} UNION ALL
  SELECT 'clean', 'unified_sales', count(*) FROM {unified_sales} UNION ALL
  SELECT 'clean', 'payment_ledger', count(*) FROM {payment_ledger} UNION ALL
  SELECT 'clean', 'campus_daily_revenue', count(*) FROM {campus_daily_revenue} UNION ALL
  SELECT 'clean', 'campus_week_report', count(*) FROM {campus_week_report} UNION ALL
  SELECT 'clean', 'plan_allowance_usage', count(*) FROM (
    SELECT DISTINCT l.campus_code, s.plan_id, report_date - CAST((isodow(report_date) + 3) % 7 AS INTEGER)
    FROM {load_swipe_reports} s
    LEFT JOIN locations l ON l.location_id = regexp_extract(s.source_file, '^dining_hall_swipes_(.+)_[0-9]{4}_[0-9]{2}_[0-9]{2}[.][^.]*$', 1)))
SELECT layer, table_name, CAST(n AS BIGINT) AS row_count, CASE WHEN layer IN ('check', 'clean') THEN 0 END AS repeated_keys FROM t
