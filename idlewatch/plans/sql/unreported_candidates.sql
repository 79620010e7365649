SELECT c.src_pos, id_usuario, id_jefatura, dias_inactivo, estado, notice.route AS notice_block,
       CASE WHEN id_jefatura IS NULL THEN 'no_manager'
            WHEN id_jefatura NOT IN (SELECT id_jefatura FROM managers) THEN 'unknown_manager'
            ELSE digest.route END AS digest_block
FROM candidates c
JOIN envelopes notice ON notice.src_pos = c.src_pos
LEFT JOIN (FROM envelopes WHERE kind = 'manager') digest ON digest.entity_id = c.id_jefatura
WHERE notice.route <> 'due' AND digest.route IS DISTINCT FROM 'due'
