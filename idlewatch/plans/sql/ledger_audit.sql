WITH known AS (
    SELECT 'user' AS kind, correo AS address, count(*) AS n FROM accounts GROUP BY ALL
    UNION ALL
    SELECT 'manager', correo_jefatura, count(*) FROM managers GROUP BY ALL
)
SELECT l.kind, correo, n_entries,
       CASE WHEN coalesce(cleaned, '') = '' THEN 'blank'
            WHEN as_stored.n > 0 THEN 'effective'
            WHEN as_cleaned.n > 0 THEN 'needs_cleaning' ELSE 'orphan' END AS finding,
       if(finding = 'blank', 0, coalesce(as_stored.n, as_cleaned.n, 0)) AS n_owners
FROM (SELECT *, count(*) AS n_entries FROM ledgers GROUP BY ALL) l
LEFT JOIN known as_stored ON as_stored.kind = l.kind AND as_stored.address = correo
LEFT JOIN known as_cleaned ON as_cleaned.kind = l.kind AND as_cleaned.address = cleaned
