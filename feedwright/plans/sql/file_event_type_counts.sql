SELECT source_file, coalesce(type, 'unknown') AS event_type, CAST(count(*) AS BIGINT) AS event_count
FROM payment_events GROUP BY 1, 2
