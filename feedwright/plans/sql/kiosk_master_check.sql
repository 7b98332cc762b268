WITH c AS (SELECT CAST(kiosk_id AS VARCHAR) AS kiosk_id, count(*) AS n FROM kiosk_sales GROUP BY 1)
SELECT kiosk_id, CAST(n AS BIGINT) AS transaction_count,
       CASE WHEN kiosk_id IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL) THEN 'MAPPED' ELSE 'UNMAPPED' END AS mapping_status
FROM c
