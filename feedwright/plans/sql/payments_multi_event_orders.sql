WITH e AS (SELECT data.object.metadata.order_id AS order_id, type FROM payment_events WHERE data.object.metadata.order_id IS NOT NULL)
SELECT order_id, CAST(count(*) AS BIGINT) AS event_count,
       array_to_string(list_sort(list_distinct(list(type))), ', ') AS event_types
FROM e GROUP BY order_id HAVING count(*) > 1 ORDER BY event_count DESC, order_id LIMIT 20
