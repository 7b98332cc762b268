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
a AS (SELECT order_id, source_file, CASE WHEN regexp_full_match(trim(replace(replace(total, '$', ''), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(replace(replace(total, '$', ''), ',', '')) AS DECIMAL(18,2)) END AS amount FROM cur),
v AS (SELECT amount, row_number() OVER (ORDER BY amount) AS k, count(*) OVER () AS n FROM a WHERE amount IS NOT NULL),
q AS (SELECT min(amount) FILTER (WHERE k >= ceil(0.25 * n)) AS q1, min(amount) FILTER (WHERE k >= ceil(0.75 * n)) AS q3 FROM v),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
SELECT order_id, source_file, amount, CASE WHEN amount < low THEN 'LOW' ELSE 'HIGH' END AS side
FROM a, f WHERE amount < low OR amount > high
