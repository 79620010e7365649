SELECT src_pos, id_usuario, correo, id_jefatura, area, ultimo_login, dias_inactivo, estado
FROM accounts
