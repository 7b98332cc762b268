WITH payments AS (SELECT *, NULLIF(trim(customer_id), '') AS customer FROM {payment_ledger}),
failures AS (
  SELECT data.object.id AS intent_id, make_timestamp(min(created) * 1000000) AS failed_at, max(data.object.amount) AS failed_cents
  FROM payment_events WHERE type = 'payment_intent.payment_failed' AND data.object.id IS NOT NULL GROUP BY ALL)
SELECT p.intent_id, p.customer AS customer_id, f.failed_at, f.failed_cents,
  n.intent_id AS next_intent_id, n.first_created AS next_created, n.paid_cents AS next_paid_cents
FROM payments p JOIN failures f USING (intent_id)
LEFT JOIN payments n ON n.customer = p.customer AND n.paid_cents > 0 AND n.first_created > f.failed_at
WHERE p.paid_cents = 0
QUALIFY row_number() OVER (PARTITION BY p.intent_id ORDER BY n.first_created NULLS LAST, n.intent_id) = 1
