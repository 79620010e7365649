SELECT id_usuario, nombre, correo, ultimo_login, id_jefatura, area,
       min(export_date) OVER (PARTITION BY id_usuario) AS first_seen,
       export_date AS last_seen,
       export_date = (SELECT max(export_date) FROM roster_history) AS listed
FROM export_accounts
WHERE id_usuario IS NOT NULL
QUALIFY export_date = max(export_date) OVER (PARTITION BY id_usuario)
