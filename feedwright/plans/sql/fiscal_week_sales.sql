WITH t AS (SELECT transaction_id, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN CAST(TRY_CAST(timestamp AS TIMESTAMPTZ) AS TIMESTAMP) END AS ts, CASE WHEN regexp_full_match(total, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(total AS DECIMAL(18,2)) END AS amount FROM kiosk_sales),
o AS (SELECT transaction_id, min(ts) AS ts, max(amount) AS amount FROM t GROUP BY transaction_id HAVING min(ts) IS NOT NULL),
w AS (SELECT *, CAST(CAST(ts - INTERVAL 4 HOUR AS DATE) - CAST((dayofweek(CAST(ts - INTERVAL 4 HOUR AS DATE)) + 3) % 7 AS INTEGER) AS TIMESTAMP) + INTERVAL 4 HOUR AS week_start FROM o)
SELECT week_start, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue FROM w GROUP BY week_start
