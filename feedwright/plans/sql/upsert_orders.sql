WITH s AS (SELECT *, CASE WHEN regexp_full_match(replace(array_to_string(string_split((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), '_')[-3:], '_'), '_', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(replace(array_to_string(string_split((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), '_')[-3:], '_'), '_', '-') AS DATE) END AS snapshot_date FROM retail_orders)
SELECT DISTINCT ON (order_id) order_id, order_date, venue, total, customer_id, meal_plan_id, source_file, snapshot_date
FROM s ORDER BY order_id, snapshot_date DESC NULLS LAST, source_file DESC, order_date DESC NULLS LAST, venue DESC NULLS LAST,
         total DESC NULLS LAST, customer_id DESC NULLS LAST, meal_plan_id DESC NULLS LAST
