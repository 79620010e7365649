SELECT run_date, if(address LIKE '%@%', string_split(address, '@')[-1], NULL) AS mail_host,
       count(*) AS n_messages,
       count(*) FILTER (outcome = 'sent') AS n_sent,
       count(*) FILTER (outcome = 'failed') AS n_failed,
       count(*) FILTER (outcome = 'pending') AS n_pending,
       sum(n_attempts)::BIGINT AS n_attempts,
       n_failed / nullif(n_sent + n_failed, 0) AS failure_rate
FROM (SELECT *, lower(trim(recipient, (SELECT chars FROM white_space))) AS address FROM outcomes)
GROUP BY run_date, mail_host
