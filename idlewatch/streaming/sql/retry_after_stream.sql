WITH later AS (
    SELECT * FROM accounts LEFT JOIN managers USING (id_jefatura) WHERE dias_inactivo + 7 >= 90
),
second_outbox AS (
    SELECT * FROM (
        SELECT 'user' AS kind, id_usuario AS entity_id, correo AS recipient FROM later
        UNION
        SELECT 'manager', id_jefatura, correo_jefatura FROM later
    ) w
    WHERE recipient <> ''
      AND NOT EXISTS (FROM ledgers l WHERE l.kind = w.kind AND l.correo = w.recipient)
      AND NOT EXISTS (
          FROM outbox o WHERE o.kind = w.kind AND o.recipient = w.recipient AND outcome <> 'failed'
      )
)
SELECT coalesce(o.kind, s.kind) AS kind, coalesce(o.entity_id, s.entity_id) AS entity_id,
       coalesce(o.recipient, s.recipient) AS recipient, outcome AS first_outcome,
       s.kind IS NOT NULL AS in_second_run
FROM outbox o
FULL JOIN second_outbox s ON s.kind = o.kind AND s.entity_id IS NOT DISTINCT FROM o.entity_id
