SELECT * FROM candidates c WHERE NOT EXISTS (FROM user_ledger l WHERE l.correo = c.correo)
