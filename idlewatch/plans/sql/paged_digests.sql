SELECT id_jefatura, ((place - 1) // 50 + 1)::INT AS page_no,
       ((n_usuarios - 1) // 50 + 1)::INT AS n_pages, n_usuarios, count(*)::INT AS n_rows,
       string_agg(row_html, '' ORDER BY place) AS filas_html
FROM (
    SELECT *, row_number() OVER (PARTITION BY id_jefatura ORDER BY src_pos) AS place,
           count(*) OVER (PARTITION BY id_jefatura) AS n_usuarios
    FROM shown_candidates
    WHERE id_jefatura IS NOT NULL AND NOT escaped
)
GROUP BY ALL
