WITH checked AS (
    SELECT run_date, n.id_usuario, dias_inactivo AS roster_days,
           (
               SELECT max(login_at) FROM logins l
               WHERE l.id_usuario = n.id_usuario AND login_at <= run_date::TIMESTAMP
           ) AS last_login
    FROM notices n
    LEFT JOIN (
        FROM accounts UNION ALL FROM export_accounts WHERE export_date <> DATE '2025-06-30'
    ) s ON s.id_usuario = n.id_usuario AND s.export_date = n.run_date
),
timed AS (
    SELECT *, floor(date_diff('microsecond', last_login, run_date::TIMESTAMP) / 864e8)::INT AS log_days
    FROM checked
)
SELECT *, CASE WHEN roster_days IS NULL THEN 'not_listed'
               WHEN roster_days < 90 THEN 'active_in_roster'
               WHEN log_days < 90 THEN 'active_in_log' ELSE 'warranted' END AS finding
FROM timed
