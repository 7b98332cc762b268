SELECT 'retail_orders' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM retail_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'kiosk_sales' AS table_name, 'transaction_id' AS column_name, CAST(transaction_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM kiosk_sales WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'payment_events' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM payment_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'locations' AS table_name, 'location_id' AS column_name, CAST(location_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM locations WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'meal_plans' AS table_name, 'plan_id' AS column_name, CAST(plan_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM meal_plans WHERE plan_id IS NOT NULL GROUP BY plan_id HAVING count(*) > 1
