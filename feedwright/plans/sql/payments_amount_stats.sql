WITH a AS (SELECT data.object.amount AS c FROM payment_events WHERE data.object.amount IS NOT NULL)
SELECT min(c) AS min_amount_cents, max(c) AS max_amount_cents, avg(c) AS avg_amount_cents, stddev_samp(c) AS stddev_amount_cents,
       min(c) / 100 AS min_amount_dollars, max(c) / 100 AS max_amount_dollars, avg(c) / 100 AS avg_amount_dollars
FROM a
