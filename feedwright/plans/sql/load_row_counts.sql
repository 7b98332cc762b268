SELECT 'retail_orders' AS feed, source_file, CAST(count(*) AS BIGINT) AS row_count FROM retail_orders GROUP BY source_file
UNION ALL SELECT 'kiosk_sales', source_file, CAST(count(*) AS BIGINT) FROM kiosk_sales GROUP BY source_file
UNION ALL SELECT 'payment_events', source_file, CAST(count(*) AS BIGINT) FROM payment_events GROUP BY source_file
UNION ALL SELECT 'plan_swipes', source_file, CAST(count(*) AS BIGINT) FROM swipe_report_lines GROUP BY source_file
