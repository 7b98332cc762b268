SELECT CAST(count(*) AS BIGINT) AS total_events, CAST(count(DISTINCT id) AS BIGINT) AS unique_event_ids,
       min(created) AS min_created, max(created) AS max_created, CAST(count(DISTINCT type) AS BIGINT) AS unique_event_types
FROM payment_events
