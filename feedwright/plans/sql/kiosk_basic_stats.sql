SELECT CAST(count(*) AS BIGINT) AS total_transactions, CAST(count(DISTINCT transaction_id) AS BIGINT) AS unique_transactions,
       min(CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN CAST(TRY_CAST(timestamp AS TIMESTAMPTZ) AS TIMESTAMP) END) AS min_timestamp, max(CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN CAST(TRY_CAST(timestamp AS TIMESTAMPTZ) AS TIMESTAMP) END) AS max_timestamp,
       CAST(count(DISTINCT kiosk_id) AS BIGINT) AS unique_kiosks, CAST(count(DISTINCT venue_name) AS BIGINT) AS unique_venues
FROM kiosk_sales
