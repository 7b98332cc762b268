WITH s AS (
  SELECT CAST(count(*) FILTER (WHERE venue_name IS NULL OR venue_name = '') AS BIGINT) AS null_venue_name,
         CAST(count(*) FILTER (WHERE payment_method IS NULL) AS BIGINT) AS null_payment_method,
         CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_id,
         CAST(count(*) AS BIGINT) AS total_rows
  FROM kiosk_sales)
SELECT *, CASE WHEN (total_rows) > 0 THEN CAST((((null_venue_name) * 20000 + (total_rows)) // (2 * (total_rows))) AS DOUBLE) / 100 END AS pct_null_venue, CASE WHEN (total_rows) > 0 THEN CAST((((null_payment_method) * 20000 + (total_rows)) // (2 * (total_rows))) AS DOUBLE) / 100 END AS pct_null_payment,
          CASE WHEN (total_rows) > 0 THEN CAST((((null_customer_id) * 20000 + (total_rows)) // (2 * (total_rows))) AS DOUBLE) / 100 END AS pct_null_customer
FROM s
