SELECT CASE grouping(area, estado) WHEN 0 THEN 'area_estado' WHEN 1 THEN 'area'
                                   WHEN 2 THEN 'estado' ELSE 'total' END AS grain,
       area, estado, count(*) AS n_accounts,
       count(*) FILTER (login_state <> 'ok') AS n_no_login,
       avg(dias_inactivo) FILTER (login_state = 'ok') AS avg_days,
       max(dias_inactivo) FILTER (login_state = 'ok') AS max_days
FROM accounts
GROUP BY CUBE (area, estado)
HAVING count(*) > 0
