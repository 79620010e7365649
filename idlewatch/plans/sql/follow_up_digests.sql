WITH told AS (
    SELECT entity_id AS id_jefatura, e.recipient, max(run_date) AS last_told_on
    FROM envelopes e JOIN outcomes USING (kind, entity_id)
    WHERE kind = 'manager' AND route = 'skipped' AND outcome = 'sent'
      AND run_date < DATE '2025-06-30'
    GROUP BY ALL
)
SELECT id_jefatura, recipient, last_told_on, ((place - 1) // 50 + 1)::INT AS page_no,
       ((n_usuarios - 1) // 50 + 1)::INT AS n_pages, n_usuarios, count(*)::INT AS n_rows,
       string_agg(row_html, '' ORDER BY place) AS filas_html
FROM (
    SELECT *, row_number() OVER (PARTITION BY id_jefatura ORDER BY src_pos) AS place,
           count(*) OVER (PARTITION BY id_jefatura) AS n_usuarios
    FROM shown_candidates c JOIN told USING (id_jefatura)
    WHERE NOT escaped AND NOT EXISTS (
        FROM export_accounts x
        WHERE x.export_date = last_told_on AND x.id_jefatura = c.id_jefatura
          AND x.id_usuario IS NOT DISTINCT FROM c.id_usuario AND x.estado <> 'Activo'
    )
)
GROUP BY ALL
