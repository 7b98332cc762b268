WITH e AS (
  SELECT type, id, min(data.object.id) AS intent_id, min(created) AS created, max(data.object.amount) AS amount
  FROM payment_events WHERE data.object.id IS NOT NULL GROUP BY ALL),
p AS (SELECT * FROM e WHERE type = 'payment_intent.succeeded'),
c AS (SELECT * FROM e WHERE type = 'charge.succeeded')
SELECT coalesce(p.intent_id, c.intent_id) AS intent_id, p.id AS payment_event_id, c.id AS charge_event_id,
  c.created - p.created AS seconds_apart, c.amount - p.amount AS difference_cents
FROM p FULL JOIN c ON p.intent_id = c.intent_id AND abs(c.created - p.created) <= 3600
