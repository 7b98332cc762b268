SELECT CAST(count(*) FILTER (WHERE data.object.metadata.order_id IS NOT NULL) AS BIGINT) AS has_order_id,
       CAST(count(*) FILTER (WHERE data.object.metadata.location_id IS NOT NULL) AS BIGINT) AS has_location_id,
       CAST(count(*) FILTER (WHERE data.object.metadata.customer_id IS NOT NULL) AS BIGINT) AS has_customer_id,
       CAST(count(*) AS BIGINT) AS total_events
FROM payment_events
