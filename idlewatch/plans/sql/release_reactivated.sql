SELECT correo, count(*) AS n_before, count(*) FILTER (released IS NOT true) AS n_after
FROM user_ledger
LEFT JOIN (
    SELECT correo, bool_and(estado = 'Activo') AS released FROM accounts WHERE correo <> ''
    GROUP BY correo
) USING (correo)
GROUP BY correo
