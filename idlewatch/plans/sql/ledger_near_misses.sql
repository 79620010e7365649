-- DuckDB's levenshtein counts bytes, so it only narrows the pairs; edits are tried by character.
WITH pairs AS MATERIALIZED (
    SELECT recipient, correo AS ledger_entry, cleaned
    FROM (SELECT DISTINCT recipient FROM outbox WHERE kind = 'user')
    JOIN (SELECT DISTINCT correo, cleaned FROM ledgers WHERE kind = 'user')
        ON abs(length(recipient) - length(cleaned)) <= 1
    WHERE levenshtein(recipient, cleaned) <= 4
)
SELECT recipient, ledger_entry, (recipient <> cleaned)::INT AS n_edits
FROM pairs
WHERE list_bool_or([
    left(recipient, n) = left(cleaned, n) AND (
        substr(recipient, n + 2) IN (substr(cleaned, n + 2), substr(cleaned, n + 1))
        OR substr(recipient, n + 1) = substr(cleaned, n + 2)
    )
    FOR n IN range(length(recipient) + 1)
])
