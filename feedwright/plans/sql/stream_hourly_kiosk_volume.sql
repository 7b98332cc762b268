WITH t AS (SELECT transaction_id, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN CAST(TRY_CAST(timestamp AS TIMESTAMPTZ) AS TIMESTAMP) END AS ts, CASE WHEN regexp_full_match(total, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(total AS DECIMAL(18,2)) END AS amount, trim(kiosk_id) AS kiosk_id FROM kiosk_sales),
k AS (SELECT DISTINCT ON (transaction_id) transaction_id, kiosk_id FROM t WHERE ts IS NOT NULL AND kiosk_id IS NOT NULL ORDER BY transaction_id, ts, kiosk_id),
o AS (SELECT transaction_id, min(ts) AS ts, max(amount) AS amount FROM t GROUP BY transaction_id HAVING min(ts) IS NOT NULL)
SELECT kiosk_id, date_trunc('hour', ts) AS hour_start, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM o LEFT JOIN k USING (transaction_id) GROUP BY 1, 2
