SELECT run_date, estado, count(*) AS n_notices, count(hours) AS n_answered,
       n_answered / n_notices AS answer_rate, median(hours) AS median_hours
FROM (
    SELECT run_date, estado, date_diff('microsecond', sent_at, (
        SELECT min(login_at) FROM logins l
        WHERE l.id_usuario = n.id_usuario
          AND login_at > sent_at AND login_at <= sent_at + INTERVAL 336 HOUR
    )) / 36e8 AS hours
    FROM notices n
    LEFT JOIN export_accounts a ON a.export_date = run_date AND a.id_usuario = n.id_usuario
)
GROUP BY run_date, estado
