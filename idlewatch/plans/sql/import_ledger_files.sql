WITH lines AS (
    SELECT file_path, site, kind, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (
        SELECT *, string_split_regex(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS texts
        FROM ledger_files
    )
),
filled AS (
    SELECT file_path, line_no::INT AS line_no, site, kind,
           if(line LIKE '"%"', replace(line[2:-2], '""', '"'), line) AS correo
    FROM lines
    WHERE trim(line, ' ' || chr(9)) <> ''
)
SELECT * FROM filled
WINDOW so_far AS (PARTITION BY file_path ORDER BY line_no)
QUALIFY first(correo) OVER so_far = 'correo' AND row_number() OVER so_far > 1 AND correo <> ''
