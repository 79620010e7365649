SELECT date_trunc('hour', attempted_at) AS hour_start, kind, count(*) AS n_attempts,
       count(*) FILTER (ok) AS n_ok, count(*) FILTER (NOT ok) AS n_failed,
       count(*) FILTER (ok IS NULL) AS n_unknown,
       n_failed / nullif(n_ok + n_failed, 0) AS failure_rate
FROM (SELECT DISTINCT * FROM receipts)
GROUP BY hour_start, kind
