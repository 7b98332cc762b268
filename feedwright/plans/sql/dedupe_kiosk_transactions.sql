WITH c AS (SELECT transaction_id, min(source_file) AS first_file, CAST(count(*) AS BIGINT) AS copies FROM kiosk_sales GROUP BY transaction_id),
f AS (SELECT DISTINCT ON (transaction_id) transaction_id, timestamp, kiosk_id, venue_name, total FROM kiosk_sales
      ORDER BY transaction_id, source_file, timestamp NULLS FIRST, kiosk_id NULLS FIRST, venue_name NULLS FIRST, total NULLS FIRST)
SELECT transaction_id, timestamp, kiosk_id, venue_name, total, first_file, copies FROM f JOIN c USING (transaction_id)
