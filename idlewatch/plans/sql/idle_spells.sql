SELECT id_usuario, started_at, ended_at, idle_days,
       if(idle_days >= 120, 'Desactivado', 'Inactivo') AS estado,
       (
           SELECT min(attempted_at) FROM receipts
           WHERE kind = 'user' AND ok AND entity_id = id_usuario
             AND attempted_at > started_at AND attempted_at < until
       ) AS notified_at
FROM (
    SELECT id_usuario, login_at AS started_at,
           if(next_at <= TIMESTAMP '2025-06-30', next_at, NULL) AS ended_at,
           coalesce(ended_at, TIMESTAMP '2025-06-30') AS until,
           date_sub('day', started_at, until)::INT AS idle_days
    FROM sign_ins
)
WHERE idle_days >= 90
