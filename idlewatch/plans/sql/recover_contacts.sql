WITH gaps AS (
    SELECT *,
           NOT regexp_full_match(coalesce(correo, ''), '[^@]+@[^@]+')
               OR translate(correo, (SELECT chars FROM white_space), '') <> correo AS needs_address,
           NOT EXISTS (FROM managers m WHERE m.id_jefatura = r.id_jefatura) AS needs_manager
    FROM sheet_rows r WHERE sheet = 'current' OR export_date < DATE '2025-06-30'
)
SELECT g.src_pos, g.id_usuario, g.correo, g.id_jefatura, g.needs_address, g.needs_manager,
       a.correo AS suggested_address, a.export_date AS address_seen_on,
       m.id_jefatura AS suggested_manager, m.export_date AS manager_seen_on
FROM gaps g
LEFT JOIN (
    SELECT DISTINCT ON (id_usuario) * FROM gaps WHERE NOT needs_address
    ORDER BY export_date DESC, src_pos
) a ON a.id_usuario = g.id_usuario AND g.needs_address
LEFT JOIN (
    SELECT DISTINCT ON (id_usuario) * FROM gaps WHERE NOT needs_manager
    ORDER BY export_date DESC, src_pos
) m ON m.id_usuario = g.id_usuario AND g.needs_manager
WHERE g.sheet = 'current' AND (g.needs_address OR g.needs_manager)
  AND g.src_pos IN (SELECT src_pos FROM candidates)
