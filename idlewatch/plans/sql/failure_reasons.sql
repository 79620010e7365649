SELECT run_date, reply_code,
       CASE reply_code // 100 WHEN 5 THEN 'permanent' WHEN 4 THEN 'temporary' ELSE 'unknown' END
           AS failure_class,
       count(*) AS n_failed, count(delivered_later) AS n_retried,
       count(*) FILTER (delivered_later) AS n_recovered,
       n_recovered / nullif(n_retried, 0) AS recovery_rate
FROM (
    SELECT run_date, try_cast(regexp_extract(last_error, '^([45]\d\d)(\D|$)', 1) AS INT) reply_code,
           (SELECT bool_or(l.outcome = 'sent') FROM outcomes l
            WHERE l.kind = o.kind AND l.entity_id IS NOT DISTINCT FROM o.entity_id
              AND l.run_date > o.run_date) AS delivered_later
    FROM outcomes o WHERE outcome = 'failed'
)
GROUP BY run_date, reply_code
