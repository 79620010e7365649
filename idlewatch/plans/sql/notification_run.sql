SELECT concat_ws('/', '2025-06-30', kind, entity_id) AS message_id, kind, entity_id,
       'avisos@example.com' AS sender, recipient,
       if(kind = 'user', 'Notificación de Inactividad', 'Resumen de Cuentas Inactivas') AS subject,
       body_html,
       (SELECT 'bannerimage' FROM mail_assets WHERE file_name = 'banner.png') AS asset_cid
FROM rendered_outbox
WHERE NOT escaped
