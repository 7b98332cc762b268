WITH t AS (SELECT CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN CAST(TRY_CAST(timestamp AS TIMESTAMPTZ) AS TIMESTAMP) END AS ts FROM kiosk_sales)
SELECT CAST(ts AS DATE) AS date, CAST(count(*) AS BIGINT) AS transactions_per_day, min(ts) AS first_transaction, max(ts) AS last_transaction
FROM t GROUP BY 1
