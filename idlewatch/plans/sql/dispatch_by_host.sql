SELECT if(contains(recipient, '@'), string_split(recipient, '@')[-1], NULL) AS mail_host,
       row_number() OVER (PARTITION BY mail_host ORDER BY kind = 'manager', src_pos, entity_id)
           AS seq,
       kind, entity_id, recipient,
       TIMESTAMP '2025-06-30 09:30:00' + to_seconds(seq - 1) AS not_before
FROM outbox
