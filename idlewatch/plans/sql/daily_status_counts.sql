SELECT midnight::DATE AS as_of,
       count(*) FILTER (days < 90) AS n_activo,
       count(*) FILTER (days BETWEEN 90 AND 119) AS n_inactivo,
       count(*) FILTER (days >= 120) AS n_desactivado
FROM (
    SELECT midnight, date_sub('day', login_at, midnight) AS days
    FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-06-30', INTERVAL 1 DAY)
        AS t (midnight)
    LEFT JOIN sign_ins ON login_at <= midnight AND midnight < coalesce(next_at, 'infinity')
)
GROUP BY midnight
