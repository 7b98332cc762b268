WITH a AS (SELECT CASE WHEN regexp_full_match(total, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(total AS DECIMAL(18,2)) END AS amount FROM kiosk_sales)
SELECT min(amount) AS min_amount, max(amount) AS max_amount,
       CAST(avg(amount) AS DOUBLE) AS avg_amount, stddev_samp(CAST(amount AS DOUBLE)) AS stddev_amount
FROM a
