SELECT if(kind = 'user', 1, 2) AS step_no, kind, entity_id, recipient,
       if(kind = 'user', 'Notificación de Inactividad', 'Resumen de Cuentas Inactivas') AS subject,
       body_html, outcome,
       (SELECT count(*) FROM ledgers l WHERE l.kind = o.kind AND l.correo = o.recipient)
           + count(*) FILTER (outcome = 'sent') OVER (PARTITION BY kind, recipient) AS n_entries
FROM rendered_outbox o
WHERE NOT escaped
