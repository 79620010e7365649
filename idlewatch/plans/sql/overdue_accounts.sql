WITH warnings AS (
    SELECT entity_id AS id_usuario, attempted_at AS warned_at, run_date + 14 AS deadline
    FROM receipts
    WHERE kind = 'user' AND ok AND deadline < DATE '2025-06-30'
    QUALIFY row_number() OVER (
        PARTITION BY entity_id ORDER BY attempted_at DESC, receipt_id DESC
    ) = 1
)
SELECT id_usuario, id_jefatura, dias_inactivo, warned_at, deadline,
       (DATE '2025-06-30' - deadline)::INT AS days_overdue
FROM accounts a JOIN warnings USING (id_usuario)
WHERE estado = 'Desactivado' AND (ultimo_login > warned_at) IS NOT true
  AND NOT EXISTS (FROM logins l WHERE l.id_usuario = a.id_usuario AND login_at > warned_at)
