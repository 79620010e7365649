SELECT *, EXISTS (FROM user_ledger l WHERE l.correo = s.correo) AS in_ledger,
       if(EXISTS (FROM user_ledger l WHERE l.correo = s.correo), 0, n_candidates) AS n_notices
FROM (
    SELECT correo, count(*) AS n_accounts, count(*) FILTER (estado <> 'Activo') AS n_candidates,
           count(DISTINCT id_jefatura) AS n_managers
    FROM accounts
    WHERE correo <> ''
    GROUP BY correo
    HAVING count(*) > 1
) s
