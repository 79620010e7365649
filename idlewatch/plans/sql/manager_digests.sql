SELECT id_jefatura, greeting AS nombre_jefatura, correo_jefatura, n_usuarios, filas_html
FROM digests
WHERE NOT escaped
