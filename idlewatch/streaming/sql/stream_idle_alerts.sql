SELECT id_usuario, login_at AS last_login, estado, login_at + to_days(days) AS alert_at
FROM (
    SELECT *, unnest(['Inactivo', 'Desactivado']) AS estado, unnest([90, 120]) AS days FROM sign_ins
)
WHERE alert_at <= (SELECT max(received_at) FROM logins) AND (next_at <= alert_at) IS NOT true
