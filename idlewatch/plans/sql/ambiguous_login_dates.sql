SELECT src_pos, id_usuario, login_text, estado, month_first AS swapped_login,
       CASE WHEN month_first + INTERVAL 120 DAY <= TIMESTAMP '2025-06-30' THEN 'Desactivado'
            WHEN month_first + INTERVAL 90 DAY <= TIMESTAMP '2025-06-30' THEN 'Inactivo'
            ELSE 'Activo' END AS swapped_estado
FROM accounts
WHERE month_first < TIMESTAMP '2025-07-01' AND swapped_estado <> estado
