SELECT id_usuario,
       CASE WHEN o.estado IS NULL THEN 'added' WHEN n.estado IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       o.correo AS old_correo, n.correo AS new_correo,
       o.id_jefatura AS old_id_jefatura, n.id_jefatura AS new_id_jefatura,
       o.estado AS old_estado, n.estado AS new_estado
FROM (FROM export_accounts WHERE export_date = (SELECT max(export_date) FROM roster_history)) o
FULL JOIN accounts n USING (id_usuario)
WHERE id_usuario IS NOT NULL
  AND (o.correo, o.id_jefatura, o.estado) IS DISTINCT FROM (n.correo, n.id_jefatura, n.estado)
