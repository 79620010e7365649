SELECT kind, entity_id, recipient, outcome, if(outcome = 'failed', last_error, NULL) AS error_text
FROM outbox
UNION ALL
SELECT kind, entity_id, recipient, route, NULL FROM envelopes WHERE route <> 'due'
