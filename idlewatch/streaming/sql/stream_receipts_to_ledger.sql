SELECT kind, entity_id, recipient AS correo FROM outbox WHERE outcome = 'sent'
