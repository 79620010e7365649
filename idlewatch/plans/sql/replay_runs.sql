WITH idle AS (
    SELECT * FROM export_accounts LEFT JOIN managers USING (id_jefatura) WHERE estado <> 'Activo'
),
wanted AS (
    SELECT export_date AS run_date, 'user' AS kind, id_usuario AS entity_id, correo AS recipient,
           NULL AS n_usuarios
    FROM idle
    UNION ALL
    SELECT export_date, 'manager', id_jefatura, correo_jefatura, count(*) FROM idle GROUP BY ALL
)
SELECT * FROM wanted w
WHERE recipient <> '' AND NOT EXISTS (
    FROM wanted e WHERE e.kind = w.kind AND e.recipient = w.recipient AND e.run_date < w.run_date
)
