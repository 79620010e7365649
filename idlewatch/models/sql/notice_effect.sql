SELECT run_date,
       count(*) FILTER (told) AS n_told, avg(returned::INT) FILTER (told) AS told_rate,
       count(*) FILTER (NOT told) AS n_untold, avg(returned::INT) FILTER (NOT told) AS untold_rate,
       told_rate - untold_rate AS lift,
       sqrt(told_rate * (1 - told_rate) / n_told + untold_rate * (1 - untold_rate) / n_untold)
           AS standard_error
FROM (
    SELECT *, EXISTS (
        FROM logins l WHERE l.id_usuario = n.entity_id
            AND login_at > started_at AND login_at <= started_at + INTERVAL 336 HOUR
    ) AS returned
    FROM (
        SELECT run_date, entity_id, outcome = 'sent' AS told,
               coalesce(sent_at, max(attempted_at) FILTER (NOT ok)) AS started_at
        FROM outcomes JOIN receipts USING (run_date, kind, entity_id)
        WHERE kind = 'user' AND run_date + 14 < DATE '2025-06-30'
          AND (outcome = 'sent' OR regexp_matches(last_error, '^4\d\d(\D|$)'))
        GROUP BY run_date, entity_id, outcome, sent_at
    ) n
)
GROUP BY run_date
