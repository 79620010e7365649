SELECT kind, recipient AS correo, min(attempted_at) AS first_sent_at,
       count(DISTINCT run_date) AS n_runs
FROM receipts r
WHERE ok AND run_date < DATE '2025-06-30' AND kind IN ('user', 'manager') AND recipient <> ''
  AND NOT EXISTS (FROM ledgers l WHERE l.kind = r.kind AND l.correo = r.recipient)
GROUP BY kind, recipient
