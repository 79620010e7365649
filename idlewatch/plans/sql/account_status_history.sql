SELECT id_usuario, min(export_date) AS valid_from, last(next_date ORDER BY export_no) AS valid_to,
       estado, id_jefatura, count(*)::INT AS n_exports
FROM (
    SELECT *, export_no - row_number() OVER (
        PARTITION BY id_usuario, estado, id_jefatura ORDER BY export_no
    ) AS stretch
    FROM export_accounts JOIN exports USING (export_date)
    WHERE id_usuario IS NOT NULL
)
GROUP BY id_usuario, estado, id_jefatura, stretch
