WITH files AS (
  SELECT source_file,
         CASE WHEN starts_with((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), 'retail_orders_') AND len(string_split(substr((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), 15), '_')) >= 4 THEN NULLIF(array_to_string(string_split(substr((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), 15), '_')[1:len(string_split(substr((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), 15), '_')) - 3], '_'), '') END AS campus_code,
         CASE WHEN regexp_full_match(replace(array_to_string(string_split((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), '_')[-3:], '_'), '_', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(replace(array_to_string(string_split((CASE WHEN regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.%' THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(source_file, '([^/]*)$', 1) END), '_')[-3:], '_'), '_', '-') AS DATE) END AS snapshot_date
  FROM (SELECT DISTINCT source_file FROM retail_orders)
),
newest AS (
  SELECT source_file FROM (
    SELECT source_file,
           row_number() OVER (PARTITION BY campus_code ORDER BY snapshot_date DESC NULLS LAST, source_file DESC) AS rn
    FROM files)
  WHERE rn = 1
),
cur AS (SELECT * FROM retail_orders WHERE source_file IN (SELECT source_file FROM newest)),
e AS (SELECT data.object.metadata.order_id AS order_id, id, type, max(data.object.amount) AS cents FROM payment_events
      GROUP BY ALL),
p AS (SELECT order_id,
             CAST(coalesce(sum(cents) FILTER (WHERE type = 'payment_intent.succeeded'), 0) AS BIGINT) AS paid_cents,
             CAST(coalesce(sum(cents) FILTER (WHERE type = 'charge.refunded'), 0) AS BIGINT) AS refunded_cents
      FROM e WHERE order_id IS NOT NULL GROUP BY order_id),
o AS (SELECT order_id, max(CASE WHEN regexp_full_match(trim(replace(replace(total, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(replace(replace(total, '$', ''), ',', '')) AS DECIMAL(18,2)) END) AS order_amount FROM cur WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT p.order_id, o.order_amount, paid_cents, refunded_cents,
       CASE WHEN o.order_id IS NULL THEN 'NO_ORDER' WHEN paid_cents = 0 THEN 'NOT_PAID'
            WHEN paid_cents = o.order_amount * 100 THEN 'MATCHED' ELSE 'MISMATCH' END AS status
FROM p LEFT JOIN o USING (order_id)
