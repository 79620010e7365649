WITH RECURSIVE teams_below AS (
    SELECT id_jefatura, id_jefatura AS team FROM bosses
    UNION
    SELECT t.id_jefatura, b.id_jefatura FROM teams_below t JOIN bosses b ON boss_id = team
)
SELECT t.id_jefatura, count(src_pos) FILTER (team = t.id_jefatura) AS n_direct,
       count(src_pos) AS n_accounts, count(*) FILTER (estado <> 'Activo') AS n_candidates,
       n_candidates / nullif(n_accounts, 0) AS idle_share
FROM teams_below t LEFT JOIN accounts a ON a.id_jefatura = team
GROUP BY t.id_jefatura
