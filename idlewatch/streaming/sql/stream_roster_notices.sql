SELECT src_pos, id_usuario, recipient, dias_inactivo, estado, nombre_jefatura
FROM candidates JOIN outbox USING (src_pos)
