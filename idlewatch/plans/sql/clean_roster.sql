SELECT src_pos, id_usuario, nombre, correo, login_text AS ultimo_login, id_jefatura, area,
       observaciones, count(*) OVER (PARTITION BY id_usuario) AS n_rows
FROM user_rows
QUALIFY src_pos = min(src_pos) OVER (PARTITION BY id_usuario)
