WITH records AS (
    SELECT id_jefatura, src_pos, array_to_string([
        if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"',
           concat(field))
        FOR field IN [id_usuario::TEXT, nombre, correo, dias_inactivo::TEXT, estado]
    ], ',') || chr(10) AS record
    FROM candidates
    WHERE id_jefatura IS NOT NULL
)
SELECT id_jefatura, count(*) AS n_usuarios,
       'id_usuario,nombre,correo,dias_inactivo,estado' || chr(10)
           || string_agg(record, '' ORDER BY src_pos) AS report_csv
FROM records
GROUP BY id_jefatura
