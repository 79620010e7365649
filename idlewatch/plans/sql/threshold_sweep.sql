WITH reachable AS (
    SELECT *,
           correo <> '' AND NOT EXISTS (FROM user_ledger l WHERE l.correo = a.correo) AS notice,
           correo_jefatura <> ''
               AND NOT EXISTS (FROM manager_ledger l WHERE l.correo = correo_jefatura) AS digest
    FROM accounts a LEFT JOIN managers USING (id_jefatura)
)
SELECT threshold_days, count(src_pos) AS n_candidates, count(*) FILTER (notice) AS n_notices,
       count(DISTINCT id_jefatura) FILTER (digest) AS n_digests
FROM unnest([30, 60, 90, 120, 180, 365]) t (threshold_days)
LEFT JOIN reachable ON dias_inactivo >= threshold_days
GROUP BY threshold_days
