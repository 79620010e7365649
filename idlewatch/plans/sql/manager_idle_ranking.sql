SELECT id_jefatura, nombre_jefatura, count(*) AS n_accounts,
       count(*) FILTER (idle) AS n_candidates,
       n_candidates / n_accounts AS idle_share,
       rank() OVER (ORDER BY count(*) FILTER (idle) DESC) AS idle_rank,
       first(id_usuario ORDER BY dias_inactivo DESC, src_pos) FILTER (idle AND login_state = 'ok')
           AS longest_idle_id,
       max(dias_inactivo) FILTER (idle AND login_state = 'ok') AS longest_idle_days
FROM (SELECT *, estado <> 'Activo' AS idle FROM accounts) LEFT JOIN managers USING (id_jefatura)
WHERE id_jefatura IS NOT NULL
GROUP BY id_jefatura, nombre_jefatura
