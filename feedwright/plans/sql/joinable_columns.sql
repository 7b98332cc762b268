WITH v AS (
  SELECT DISTINCT * FROM (
    SELECT 'locations.location_id' AS name, "location_id" AS value FROM locations UNION ALL
    SELECT 'locations.location_name' AS name, "location_name" AS value FROM locations UNION ALL
    SELECT 'locations.campus_code' AS name, "campus_code" AS value FROM locations UNION ALL
    SELECT 'locations.category' AS name, "category" AS value FROM locations UNION ALL
    SELECT 'locations.subcategory' AS name, "subcategory" AS value FROM locations UNION ALL
    SELECT 'locations.building' AS name, "building" AS value FROM locations UNION ALL
    SELECT 'locations.profit_center' AS name, "profit_center" AS value FROM locations UNION ALL
    SELECT 'locations.operating_hours' AS name, "operating_hours" AS value FROM locations UNION ALL
    SELECT 'meal_plans.plan_id' AS name, "plan_id" AS value FROM meal_plans UNION ALL
    SELECT 'meal_plans.plan_name' AS name, "plan_name" AS value FROM meal_plans UNION ALL
    SELECT 'meal_plans.plan_type' AS name, "plan_type" AS value FROM meal_plans UNION ALL
    SELECT 'meal_plans.description' AS name, "description" AS value FROM meal_plans UNION ALL
    SELECT 'meal_plans.academic_year' AS name, "academic_year" AS value FROM meal_plans UNION ALL
    SELECT 'meal_plans.target_audience' AS name, "target_audience" AS value FROM meal_plans UNION ALL
    SELECT 'meal_plans.weekly_reset_day' AS name, "weekly_reset_day" AS value FROM meal_plans UNION ALL
    SELECT 'meal_plans.weekly_reset_time' AS name, "weekly_reset_time" AS value FROM meal_plans UNION ALL
    SELECT 'products.product_id' AS name, "product_id" AS value FROM products UNION ALL
    SELECT 'products.product_name' AS name, "product_name" AS value FROM products UNION ALL
    SELECT 'products.category' AS name, "category" AS value FROM products UNION ALL
    SELECT 'products.subcategory' AS name, "subcategory" AS value FROM products UNION ALL
    SELECT 'products.location_type' AS name, "location_type" AS value FROM products UNION ALL
    SELECT 'products.size' AS name, "size" AS value FROM products UNION ALL
    SELECT 'products.dietary_tags' AS name, "dietary_tags" AS value FROM products UNION ALL
    SELECT 'products.allergens' AS name, "allergens" AS value FROM products UNION ALL
    SELECT 'products.calories' AS name, "calories" AS value FROM products UNION ALL
    SELECT 'products.description' AS name, "description" AS value FROM products UNION ALL
    SELECT 'retail_orders.order_id' AS name, "order_id" AS value FROM retail_orders UNION ALL
    SELECT 'retail_orders.order_date' AS name, "order_date" AS value FROM retail_orders UNION ALL
    SELECT 'retail_orders.venue' AS name, "venue" AS value FROM retail_orders UNION ALL
    SELECT 'retail_orders.total' AS name, "total" AS value FROM retail_orders UNION ALL
    SELECT 'retail_orders.customer_id' AS name, "customer_id" AS value FROM retail_orders UNION ALL
    SELECT 'retail_orders.meal_plan_id' AS name, "meal_plan_id" AS value FROM retail_orders UNION ALL
    SELECT 'retail_orders.source_file' AS name, "source_file" AS value FROM retail_orders UNION ALL
    SELECT 'kiosk_sales.timestamp' AS name, "timestamp" AS value FROM kiosk_sales UNION ALL
    SELECT 'kiosk_sales.kiosk_id' AS name, "kiosk_id" AS value FROM kiosk_sales UNION ALL
    SELECT 'kiosk_sales.venue_name' AS name, "venue_name" AS value FROM kiosk_sales UNION ALL
    SELECT 'kiosk_sales.total' AS name, "total" AS value FROM kiosk_sales UNION ALL
    SELECT 'kiosk_sales.payment_method' AS name, "payment_method" AS value FROM kiosk_sales UNION ALL
    SELECT 'kiosk_sales.customer_id' AS name, "customer_id" AS value FROM kiosk_sales UNION ALL
    SELECT 'kiosk_sales.source_file' AS name, "source_file" AS value FROM kiosk_sales UNION ALL
    SELECT 'payment_events.id' AS name, "id" AS value FROM payment_events UNION ALL
    SELECT 'payment_events.type' AS name, "type" AS value FROM payment_events UNION ALL
    SELECT 'payment_events.data.object.id' AS name, data.object.id AS value FROM payment_events UNION ALL
    SELECT 'payment_events.data.object.currency' AS name, data.object.currency AS value FROM payment_events UNION ALL
    SELECT 'payment_events.data.object.status' AS name, data.object.status AS value FROM payment_events UNION ALL
    SELECT 'payment_events.data.object.metadata.order_id' AS name, data.object.metadata.order_id AS value FROM payment_events UNION ALL
    SELECT 'payment_events.data.object.metadata.location_id' AS name, data.object.metadata.location_id AS value FROM payment_events UNION ALL
    SELECT 'payment_events.data.object.metadata.customer_id' AS name, data.object.metadata.customer_id AS value FROM payment_events UNION ALL
    SELECT 'payment_events.source_file' AS name, "source_file" AS value FROM payment_events UNION ALL
    SELECT 'swipe_report_lines.source_file' AS name, "source_file" AS value FROM swipe_report_lines UNION ALL
    SELECT 'swipe_report_lines.line' AS name, "line" AS value FROM swipe_report_lines UNION ALL
    SELECT 'landing_files.file_name' AS name, "file_name" AS value FROM landing_files UNION ALL
    SELECT 'landing_files.feed' AS name, "feed" AS value FROM landing_files UNION ALL
    SELECT 'meal_plan_members.campus_code' AS name, "campus_code" AS value FROM meal_plan_members UNION ALL
    SELECT 'meal_plan_members.plan_id' AS name, "plan_id" AS value FROM meal_plan_members UNION ALL
    SELECT 'meal_plan_members.semester' AS name, "semester" AS value FROM meal_plan_members
  ) WHERE value <> ''),
sizes AS (SELECT name, count(*) AS n FROM v GROUP BY name)
SELECT a.name AS column_name, b.name AS other_column, s.n AS distinct_values, count(*) AS shared_values, count(*) = s.n AS included
FROM v a JOIN v b ON a.value = b.value AND a.name <> b.name JOIN sizes s ON s.name = a.name
GROUP BY a.name, b.name, s.n
