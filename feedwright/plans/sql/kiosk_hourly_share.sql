WITH c AS (SELECT CAST(hour(CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN CAST(TRY_CAST(timestamp AS TIMESTAMPTZ) AS TIMESTAMP) END) AS INTEGER) AS hour_of_day, count(*) AS n FROM kiosk_sales GROUP BY 1)
SELECT hour_of_day, CAST(n AS BIGINT) AS transaction_count, CASE WHEN ((SELECT count(*) FROM kiosk_sales)) > 0 THEN CAST((((n) * 20000 + ((SELECT count(*) FROM kiosk_sales))) // (2 * ((SELECT count(*) FROM kiosk_sales)))) AS DOUBLE) / 100 END AS pct_of_total FROM c
