SELECT src_pos, entity_id AS id_usuario, recipient, body_html, outcome
FROM rendered_outbox
WHERE kind = 'user' AND NOT escaped
