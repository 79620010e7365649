SELECT id_usuario, last_login_at, export_date AS last_listed_on, id_jefatura
FROM (SELECT id_usuario, max(login_at) AS last_login_at FROM sign_ins GROUP BY id_usuario)
ANTI JOIN users_raw USING (id_usuario)
LEFT JOIN export_accounts USING (id_usuario)
WHERE last_login_at + INTERVAL 90 DAY > TIMESTAMP '2025-06-30'
QUALIFY row_number() OVER (PARTITION BY id_usuario ORDER BY export_date DESC) = 1
