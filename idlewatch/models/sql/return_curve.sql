WITH starts AS (
    SELECT id_usuario, min(sent_at) AS sent_at FROM notices
    WHERE sent_at < TIMESTAMP '2025-07-01'
    GROUP BY id_usuario
),
durations AS (
    SELECT min(login_at) AS returned_at,
           date_sub('day', sent_at, coalesce(returned_at, TIMESTAMP '2025-07-01')) AS duration
    FROM starts s
    LEFT JOIN (FROM logins WHERE login_at < TIMESTAMP '2025-07-01') l
        ON l.id_usuario = s.id_usuario AND login_at > sent_at
    GROUP BY s.id_usuario, sent_at
)
SELECT *, product(1 - n_returned / greatest(n_at_risk, 1)) OVER (ORDER BY day_no) AS still_away
FROM (
    SELECT day_no::INT AS day_no, count(duration) AS n_at_risk,
           count(returned_at) FILTER (duration = day_no) AS n_returned
    FROM range(121) t (day_no) LEFT JOIN durations ON duration >= day_no
    GROUP BY day_no
)
