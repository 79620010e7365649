WITH coming AS (
    SELECT *, CASE WHEN dias_inactivo + ahead >= 120 THEN 'Desactivado'
                   WHEN dias_inactivo + ahead >= 90 THEN 'Inactivo' ELSE 'Activo' END AS next_estado
    FROM (SELECT *, unnest(range(1, 15))::INT AS ahead FROM accounts WHERE login_state = 'ok')
)
SELECT src_pos, id_usuario, correo, estado, next_estado, DATE '2025-06-30' + ahead AS change_date,
       next_estado = 'Inactivo' AND coalesce(correo, '') <> ''
           AND NOT EXISTS (FROM user_ledger l WHERE l.correo = c.correo) AS gets_notice
FROM coming c
WHERE next_estado <> estado
QUALIFY ahead = min(ahead) OVER (PARTITION BY src_pos)
