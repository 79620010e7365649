SELECT run_date, id_usuario, sent_at, min(login_at) AS returned_at,
       count(DISTINCT login_id) AS n_logins
FROM notices JOIN logins USING (id_usuario)
WHERE login_at > sent_at AND login_at <= sent_at + INTERVAL 336 HOUR
GROUP BY ALL
