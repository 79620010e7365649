SELECT kind, correo, count(*) FILTER (is_old) AS n_before, count(*) AS n_after
FROM (
    SELECT kind, correo, true AS is_old FROM ledgers
    UNION ALL
    SELECT kind, recipient, false FROM outbox WHERE outcome = 'sent'
)
GROUP BY kind, correo
