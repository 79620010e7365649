SELECT kind, cleaned AS correo, count(*) AS n_entries, count(DISTINCT l.correo) AS n_spellings,
       NOT bool_or(l.correo = cleaned) AS newly_effective
FROM ledgers l
WHERE cleaned <> ''
GROUP BY kind, cleaned
