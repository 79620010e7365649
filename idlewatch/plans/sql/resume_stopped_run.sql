SELECT kind, entity_id, recipient,
       CASE WHEN sent_at < TIMESTAMP '2025-06-30 14:00:00' THEN 'before_stop'
            WHEN outcome = 'sent' THEN 'after_restart' ELSE 'never' END AS recorded,
       (outcome = 'sent')::BIGINT AS n_entries
FROM outbox
