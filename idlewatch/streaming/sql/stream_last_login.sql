SELECT id_usuario, login_at AS ultimo_login, canal,
       floor(date_diff('microsecond', login_at, TIMESTAMP '2025-06-30') / 864e8)::INT
           AS dias_inactivo,
       CASE WHEN dias_inactivo >= 120 THEN 'Desactivado'
            WHEN dias_inactivo >= 90 THEN 'Inactivo' ELSE 'Activo' END AS estado
FROM logins
WHERE id_usuario IS NOT NULL AND login_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_usuario ORDER BY login_at DESC, login_id DESC) = 1
