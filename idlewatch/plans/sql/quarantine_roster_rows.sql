WITH checked AS (
    SELECT src_pos, id_usuario,
           id_usuario IS NULL AS missing_id,
           src_pos > min(src_pos) OVER (PARTITION BY id_usuario) AS repeated_id,
           coalesce(correo, '') = '' AS missing_address,
           correo <> '' AND (
               translate(correo, (SELECT chars FROM white_space), '') <> correo
               OR NOT regexp_full_match(correo, '[^@]+@[^@]+')
           ) AS malformed_address,
           login_state = 'missing' AS missing_login,
           login_state = 'unreadable' AS unreadable_login,
           ultimo_login >= TIMESTAMP '2025-07-01' AS future_login,
           id_jefatura IS NULL AS missing_manager,
           id_jefatura IS NOT NULL
               AND id_jefatura NOT IN (SELECT id_jefatura FROM managers) AS unknown_manager
    FROM user_rows
)
SELECT src_pos, problem, id_usuario
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (src_pos, id_usuario)) INTO NAME problem VALUE applies)
WHERE applies
