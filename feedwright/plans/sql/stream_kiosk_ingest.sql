WITH t AS (SELECT transaction_id, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN CAST(TRY_CAST(timestamp AS TIMESTAMPTZ) AS TIMESTAMP) END AS ts, kiosk_id, venue_name, CASE WHEN regexp_full_match(total, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(total AS DECIMAL(18,2)) END AS amount, source_file FROM kiosk_sales)
SELECT DISTINCT ON (transaction_id) transaction_id, ts, kiosk_id, venue_name, amount, source_file
FROM t WHERE ts IS NOT NULL
ORDER BY transaction_id, source_file, ts NULLS FIRST, kiosk_id NULLS FIRST, venue_name NULLS FIRST, amount NULLS FIRST
