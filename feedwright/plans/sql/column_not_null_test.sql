SELECT 'retail_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE order_id IS NULL) = 0 AS passed FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'order_date' AS column_name, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE order_date IS NULL) = 0 AS passed FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'venue' AS column_name, CAST(count(*) FILTER (WHERE venue IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE venue IS NULL) = 0 AS passed FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'total' AS column_name, CAST(count(*) FILTER (WHERE total IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE total IS NULL) = 0 AS passed FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'meal_plan_id' AS column_name, CAST(count(*) FILTER (WHERE meal_plan_id IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE meal_plan_id IS NULL) = 0 AS passed FROM retail_orders
UNION ALL
SELECT 'kiosk_sales' AS table_name, 'transaction_id' AS column_name, CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE transaction_id IS NULL) = 0 AS passed FROM kiosk_sales
UNION ALL
SELECT 'kiosk_sales' AS table_name, 'timestamp' AS column_name, CAST(count(*) FILTER (WHERE timestamp IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE timestamp IS NULL) = 0 AS passed FROM kiosk_sales
UNION ALL
SELECT 'kiosk_sales' AS table_name, 'kiosk_id' AS column_name, CAST(count(*) FILTER (WHERE kiosk_id IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE kiosk_id IS NULL) = 0 AS passed FROM kiosk_sales
UNION ALL
SELECT 'kiosk_sales' AS table_name, 'venue_name' AS column_name, CAST(count(*) FILTER (WHERE venue_name IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE venue_name IS NULL) = 0 AS passed FROM kiosk_sales
UNION ALL
SELECT 'payment_events' AS table_name, 'id' AS column_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE id IS NULL) = 0 AS passed FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'type' AS column_name, CAST(count(*) FILTER (WHERE type IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE type IS NULL) = 0 AS passed FROM payment_events
UNION ALL
SELECT 'payment_events' AS table_name, 'data' AS column_name, CAST(count(*) FILTER (WHERE data IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE data IS NULL) = 0 AS passed FROM payment_events
UNION ALL
SELECT 'locations' AS table_name, 'location_id' AS column_name, CAST(count(*) FILTER (WHERE location_id IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE location_id IS NULL) = 0 AS passed FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'seating_capacity' AS column_name, CAST(count(*) FILTER (WHERE seating_capacity IS NULL) AS BIGINT) AS null_rows, count(*) FILTER (WHERE seating_capacity IS NULL) = 0 AS passed FROM locations
