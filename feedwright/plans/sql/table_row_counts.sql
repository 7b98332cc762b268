SELECT 'locations' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM locations
UNION ALL SELECT 'meal_plans' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM meal_plans
UNION ALL SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM products
UNION ALL SELECT 'retail_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM retail_orders
UNION ALL SELECT 'kiosk_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM kiosk_sales
UNION ALL SELECT 'payment_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM payment_events
UNION ALL SELECT 'swipe_report_lines' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM swipe_report_lines
UNION ALL SELECT 'landing_files' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM landing_files
