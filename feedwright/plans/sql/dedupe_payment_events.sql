WITH e AS (SELECT id, type, created, data.object.amount AS amount_cents, data.object.metadata.order_id AS order_id, source_file FROM payment_events),
c AS (SELECT id, min(source_file) AS first_file, CAST(count(*) AS BIGINT) AS deliveries FROM e GROUP BY id),
f AS (SELECT DISTINCT ON (id) id, type, created, amount_cents, order_id FROM e
      ORDER BY id, source_file, type NULLS FIRST, created NULLS FIRST, amount_cents NULLS FIRST, order_id NULLS FIRST)
SELECT id, type, created, amount_cents, order_id, first_file, deliveries FROM f JOIN c USING (id)
