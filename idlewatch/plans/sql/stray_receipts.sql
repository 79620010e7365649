SELECT DISTINCT receipt_id, r.kind, r.entity_id, r.recipient, ok,
       if(o.kind IS NULL, 'no_message', 'other_recipient') AS problem,
       o.recipient AS planned_recipient
FROM receipts r
LEFT JOIN outbox o ON o.kind = r.kind AND o.entity_id IS NOT DISTINCT FROM r.entity_id
WHERE run_date = DATE '2025-06-30' AND (o.kind IS NULL OR r.recipient IS DISTINCT FROM o.recipient)
