WITH e AS (SELECT data.object.id AS intent_id, type, created FROM payment_events WHERE data.object.id IS NOT NULL),
starts AS (SELECT intent_id, min(created) AS opened FROM e WHERE type = 'payment_intent.created' GROUP BY ALL),
facts AS (
  SELECT intent_id, o.opened,
    coalesce(bool_or(type = 'payment_intent.succeeded' AND created <= o.opened + 86400), false) AS paid,
    coalesce(bool_or(type = 'payment_intent.payment_failed' AND created <= o.opened + 86400), false) AS failed
  FROM e JOIN starts o USING (intent_id) GROUP BY ALL)
SELECT intent_id, make_timestamp(opened * 1000000) AS opened_at, failed
FROM facts WHERE NOT paid AND opened + 86400 < (SELECT max(created) FROM payment_events) - 3 * 86400
