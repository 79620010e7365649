SELECT kind, entity_id, recipient, body_html FROM rendered_outbox WHERE escaped
