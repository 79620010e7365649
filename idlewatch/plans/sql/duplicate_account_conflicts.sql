SELECT id_usuario, count(*) AS n_rows,
       count(DISTINCT nullif(correo, '')) AS n_addresses,
       count(DISTINCT id_jefatura) AS n_managers,
       arg_min(estado, src_pos) AS estado_first,
       coalesce(arg_max(estado, ultimo_login), 'Desactivado') AS estado_latest,
       estado_latest = 'Activo' AND estado_first <> 'Activo' AS wrongly_idle
FROM user_rows
WHERE id_usuario IS NOT NULL
GROUP BY id_usuario
HAVING count(*) > 1
