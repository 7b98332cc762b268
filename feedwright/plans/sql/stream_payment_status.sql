WITH e AS (SELECT DISTINCT ON (data.object.id, id) id, data.object.id AS intent_id, created, type, data.object.status AS status,
                   data.object.metadata.order_id AS order_id FROM payment_events
                   WHERE data.object.id IS NOT NULL AND id IS NOT NULL
                   ORDER BY data.object.id, id, created DESC NULLS LAST, type DESC NULLS LAST, status DESC NULLS LAST, order_id DESC NULLS LAST),
l AS (SELECT DISTINCT ON (intent_id) intent_id, type, status, created, order_id FROM e ORDER BY intent_id, created DESC NULLS LAST, id DESC),
n AS (SELECT intent_id, CAST(count(*) AS BIGINT) AS event_count FROM e GROUP BY intent_id)
SELECT intent_id, type AS last_event_type, status AS last_status, created AS last_created, event_count, order_id
FROM l JOIN n USING (intent_id)
