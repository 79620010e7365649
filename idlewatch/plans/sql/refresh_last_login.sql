SELECT src_pos, id_usuario, latest AS ultimo_login, latest IS DISTINCT FROM listed AS updated,
       old_estado,
       coalesce(floor(date_diff('microsecond', latest, TIMESTAMP '2025-06-30') / 864e8), 999)::INT
           AS dias_inactivo,
       CASE WHEN dias_inactivo >= 120 THEN 'Desactivado'
            WHEN dias_inactivo >= 90 THEN 'Inactivo' ELSE 'Activo' END AS estado
FROM (
    SELECT src_pos, id_usuario, ultimo_login AS listed, estado AS old_estado,
           greatest(
               ultimo_login, (SELECT max(login_at) FROM logins l WHERE l.id_usuario = a.id_usuario)
           ) AS latest
    FROM accounts a
)
