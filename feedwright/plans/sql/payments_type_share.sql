WITH c AS (SELECT type, count(*) AS n FROM payment_events GROUP BY type)
SELECT type, CAST(n AS BIGINT) AS event_count, CASE WHEN ((SELECT count(*) FROM payment_events)) > 0 THEN CAST((((n) * 20000 + ((SELECT count(*) FROM payment_events))) // (2 * ((SELECT count(*) FROM payment_events)))) AS DOUBLE) / 100 END AS pct_of_total FROM c
