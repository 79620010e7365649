SELECT kind, recipient, count(DISTINCT run_date) AS n_failed_runs,
       min(run_date) AS first_failed, max(run_date) AS last_failed,
       last(error_text ORDER BY attempted_at, receipt_id) AS last_error
FROM receipts r
WHERE NOT ok AND recipient IS NOT NULL AND NOT EXISTS (
    FROM receipts s
    WHERE s.ok AND s.kind = r.kind AND s.recipient = r.recipient AND s.run_date >= r.run_date
)
GROUP BY kind, recipient
HAVING n_failed_runs >= 3
