SELECT src_pos, id_usuario, recipient, dias_inactivo, last_told_on,
       if(ultimo_login IS NULL, NULL, DATE '2025-06-30' - (dias_inactivo - 120)) AS deactivated_on
FROM candidates
JOIN envelopes USING (src_pos)
JOIN (
    SELECT id_usuario, max(run_date) AS last_told_on FROM notices
    WHERE run_date < DATE '2025-06-30' GROUP BY id_usuario
) USING (id_usuario)
LEFT JOIN (
    SELECT id_usuario, export_date AS last_told_on, estado AS told_status FROM export_accounts
) USING (id_usuario, last_told_on)
WHERE route = 'skipped' AND estado = 'Desactivado'
  AND coalesce(told_status <> 'Desactivado', last_told_on < deactivated_on)
