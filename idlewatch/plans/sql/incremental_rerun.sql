WITH later AS (
    SELECT * FROM accounts LEFT JOIN managers USING (id_jefatura) WHERE dias_inactivo + 7 >= 90
),
wanted AS (
    SELECT 'user' AS kind, id_usuario AS entity_id, correo AS recipient, NULL AS n_usuarios
    FROM later
    UNION ALL
    SELECT 'manager', id_jefatura, correo_jefatura, count(*) FROM later GROUP BY ALL
)
SELECT kind, entity_id, recipient,
       EXISTS (
           FROM outbox o WHERE o.kind = w.kind AND o.entity_id IS NOT DISTINCT FROM w.entity_id
       ) AS is_retry,
       n_usuarios
FROM wanted w
WHERE recipient <> ''
  AND NOT EXISTS (FROM ledgers l WHERE l.kind = w.kind AND l.correo = w.recipient)
  AND NOT EXISTS (
      FROM outbox o WHERE o.kind = w.kind AND o.recipient = w.recipient AND outcome <> 'failed'
  )
