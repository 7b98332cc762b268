WITH c AS (SELECT venue_name, count(*) AS n FROM kiosk_sales GROUP BY venue_name)
SELECT venue_name, CAST(n AS BIGINT) AS transaction_count, CASE WHEN ((SELECT count(*) FROM kiosk_sales)) > 0 THEN CAST((((n) * 20000 + ((SELECT count(*) FROM kiosk_sales))) // (2 * ((SELECT count(*) FROM kiosk_sales)))) AS DOUBLE) / 100 END AS pct_of_total FROM c
