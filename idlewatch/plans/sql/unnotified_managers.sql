SELECT id_jefatura, greeting AS nombre_jefatura, correo_jefatura, n_usuarios
FROM digests d
WHERE NOT escaped AND NOT EXISTS (FROM manager_ledger l WHERE l.correo = d.correo_jefatura)
