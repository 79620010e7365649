SELECT export_date,
       (SELECT count(*) FROM roster_history h WHERE h.export_date = a.export_date) AS n_rows,
       count(*) AS n_accounts,
       count(*) FILTER (coalesce(correo, '') = '') AS n_no_address,
       count(*) FILTER (login_state = 'missing') AS n_missing_login,
       count(*) FILTER (login_state = 'unreadable') AS n_unreadable_login,
       count(*) FILTER (estado <> 'Activo') AS n_candidates,
       (n_missing_login + n_unreadable_login) / nullif(n_candidates, 0) AS blind_share
FROM export_accounts a
GROUP BY export_date
