WITH departed AS (
    SELECT id_usuario AS id, max(export_date) AS last_seen, count(*) AS n_roster_rows
    FROM roster_history h
    WHERE id_usuario IS NOT NULL
      AND NOT EXISTS (FROM users_raw u WHERE u.id_usuario = h.id_usuario)
      AND NOT EXISTS (FROM users_raw u WHERE u.id_jefatura = h.id_usuario)
      AND NOT EXISTS (FROM managers_raw m WHERE m.id_jefatura = h.id_usuario)
      AND NOT EXISTS (
          FROM logins l WHERE l.id_usuario = h.id_usuario AND login_at > TIMESTAMP '2025-04-01'
      )
    GROUP BY id_usuario HAVING last_seen <= DATE '2025-04-01'
),
in_use AS (
    SELECT correo FROM sheet_rows ANTI JOIN departed ON id = id_usuario
    UNION
    SELECT lower(trim(correo, (SELECT chars FROM white_space))) FROM managers_raw
),
freed AS (
    SELECT DISTINCT id, correo
    FROM sheet_rows JOIN departed ON id = id_usuario ANTI JOIN in_use USING (correo)
    WHERE correo <> ''
)
SELECT id AS id_usuario, last_seen, n_roster_rows,
       (SELECT count(*) FROM logins l WHERE l.id_usuario = d.id) AS n_logins,
       (SELECT count(*) FROM receipts WHERE entity_id = d.id) AS n_receipts,
       (SELECT count(*) FROM freed f JOIN ledgers ON cleaned = f.correo WHERE f.id = d.id)
           AS n_ledger_entries
FROM departed d
