SELECT e.kind, e.entity_id, e.recipient, NULL::TEXT AS asset_cid,
       count(sent_at) OVER (PARTITION BY e.kind, e.recipient) > 0 AS in_ledger
FROM envelopes e
LEFT JOIN (FROM outcomes WHERE run_date = DATE '2025-06-30') o
    ON o.kind = e.kind AND o.entity_id IS NOT DISTINCT FROM e.entity_id
WHERE route <> 'unroutable'
