WITH RECURSIVE reachable AS (
    SELECT m.id_jefatura, correo_jefatura
    FROM managers m LEFT JOIN accounts a ON a.id_usuario = m.id_jefatura
    WHERE correo_jefatura <> '' AND coalesce(estado, 'Activo') = 'Activo'
),
routes AS (
    SELECT id_jefatura, id_jefatura AS target_id, correo_jefatura AS recipient, 0 AS n_steps
    FROM reachable
    UNION ALL
    SELECT id_usuario, target_id, recipient, n_steps + 1
    FROM routes JOIN accounts USING (id_jefatura)
    WHERE id_usuario NOT IN (SELECT id_jefatura FROM reachable)
)
SELECT id_jefatura, count(*) AS n_usuarios, target_id, recipient, n_steps
FROM candidates LEFT JOIN routes USING (id_jefatura)
WHERE id_jefatura IS NOT NULL
GROUP BY ALL
