SELECT *, n_accounts / sum(n_accounts) OVER (PARTITION BY from_date, from_estado) AS from_share
FROM transitions
