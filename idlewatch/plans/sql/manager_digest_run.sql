SELECT id_jefatura, recipient, n_usuarios, body_html, outcome
FROM rendered_outbox o JOIN digests d ON d.id_jefatura = o.entity_id AND d.escaped = o.escaped
WHERE kind = 'manager' AND NOT o.escaped
