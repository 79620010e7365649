WITH RECURSIVE below AS (
    SELECT id_jefatura, id_jefatura AS top_id, 0 AS n_steps FROM bosses WHERE boss_id IS NULL
    UNION ALL
    SELECT b.id_jefatura, top_id, n_steps + 1
    FROM below JOIN bosses b ON boss_id = below.id_jefatura
)
SELECT id_jefatura, boss_id, top_id, n_steps, top_id IS NULL AS loops
FROM bosses LEFT JOIN below USING (id_jefatura)
