WITH RECURSIVE links AS (
    SELECT DISTINCT a.id_usuario, b.id_usuario AS other
    FROM user_rows a JOIN user_rows b USING (correo)
    WHERE correo <> '' AND a.id_usuario <> b.id_usuario
),
relatives AS (
    SELECT id_usuario, id_usuario AS relative FROM accounts WHERE id_usuario IS NOT NULL
    UNION
    SELECT r.id_usuario, other FROM relatives r JOIN links ON links.id_usuario = relative
)
SELECT r.id_usuario, min(relative) AS group_id, count(*) AS group_size,
       min(a.estado) FILTER (relative = r.id_usuario) AS estado,
       bool_or(a.estado = 'Activo') AS group_active
FROM relatives r JOIN accounts a ON a.id_usuario = relative
GROUP BY r.id_usuario
