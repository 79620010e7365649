WITH pages AS (
    SELECT id_jefatura, ((place - 1) // 50 + 1)::INT AS page_no,
           string_agg(row_html, '' ORDER BY place) AS page_html
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id_jefatura ORDER BY src_pos) AS place
        FROM shown_candidates WHERE NOT escaped
    )
    GROUP BY ALL
)
SELECT kind, entity_id, recipient, 1 AS page_no, 1 AS n_pages, body_html
FROM rendered_outbox WHERE kind = 'user' AND NOT escaped
UNION ALL
SELECT kind, entity_id, recipient, page_no, ((n_usuarios - 1) // 50 + 1)::INT,
       string_agg(concat(piece, MAP {
           'NOMBRE_JEFATURA': greeting, 'N_ENVIADOS': n_usuarios::TEXT,
           'FILAS_TABLA': page_html, 'BANNER_CID': 'bannerimage'
       }[placeholder]), '' ORDER BY piece_no)
FROM digests
JOIN pages USING (id_jefatura)
JOIN outbox ON entity_id = id_jefatura
JOIN template_pieces USING (kind)
WHERE kind = 'manager' AND NOT escaped
GROUP BY kind, entity_id, recipient, page_no, n_usuarios
