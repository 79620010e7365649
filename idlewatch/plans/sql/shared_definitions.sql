-- Definitions that the statements of all jobs can use.
WITH
-- Unicode white space together with the separators U+001C to U+001F.
white_space AS (
    SELECT string_agg(chr(code::INT), '') AS chars FROM range(1, 12289) t (code)
    WHERE regexp_matches(chr(code::INT), '[\pZ\x09-\x0d\x1c-\x1f\x85]')
),
-- The rows of the current sheet and of all earlier exports.
sheet_rows AS NOT MATERIALIZED (
    SELECT * REPLACE (lower(trim(correo, (SELECT chars FROM white_space))) AS correo),
           trim(ultimo_login, (SELECT chars FROM white_space)) AS stripped
    FROM (
        SELECT 'current' AS sheet, DATE '2025-06-30' AS export_date, * FROM users_raw
        UNION ALL BY NAME
        SELECT 'history' AS sheet, * FROM roster_history
    )
),
login_parts AS NOT MATERIALIZED (
    SELECT *,
           regexp_extract_all(stripped, '[0-9]+') AS part,
           regexp_matches(stripped, '^[0-9]{4}') AS year_first,
           regexp_full_match(
               stripped,
               '(\d\d?/\d\d?/\d\d(\d\d)?|\d\d?-\d\d?-\d{4}|\d\d?\.\d\d?\.\d{4}|\d{4}-\d\d?-\d\d?)'
               || '( \d\d?:\d\d(:\d\d(\.\d{1,6})?)?)?'
               || '|\d{4}-\d\d?-\d\d?T\d\d?:\d\d(:\d\d(\.\d{1,6})?)?'
           ) AS fits
    FROM sheet_rows
),
login_fields AS NOT MATERIALIZED (
    SELECT *,
           try_cast(lpad(if(year_first, part[1], part[3]), 4, '20') AS INT) AS y,
           try_cast(part[2] AS INT) AS m,
           try_cast(if(year_first, part[3], part[1]) AS INT) AS d,
           try_cast(coalesce(part[4], '0') AS INT) AS hh,
           try_cast(coalesce(part[5], '0') AS INT) AS mi,
           try_cast(coalesce(part[6], '0') AS INT) AS ss,
           try_cast(rpad(coalesce(part[7], ''), 6, '0') AS INT) AS us
    FROM login_parts
),
parsed_rows AS NOT MATERIALIZED (
    SELECT sheet, export_date, src_pos, id_usuario, nombre, correo, id_jefatura, area,
           observaciones, stripped, ultimo_login AS login_text,
           CASE WHEN fits AND y > 0 AND hh < 24 AND mi < 60 AND ss < 60
                THEN to_hours(hh) + to_minutes(mi) + to_seconds(ss) + to_microseconds(us)
           END AS clock,
           try(make_date(y, m, d)) + clock AS day_first,
           CASE WHEN NOT year_first THEN try(make_date(y, d, m)) + clock END AS month_first
    FROM login_fields
),
classified_rows AS NOT MATERIALIZED (
    SELECT *, day_first AS ultimo_login,
           CASE WHEN coalesce(stripped, '') = '' THEN 'missing'
                WHEN day_first IS NULL THEN 'unreadable' ELSE 'ok' END AS login_state,
           coalesce(floor(date_diff('microsecond', day_first, export_date::TIMESTAMP) / 864e8), 999)
               ::INT AS dias_inactivo,
           CASE WHEN dias_inactivo >= 120 THEN 'Desactivado'
                WHEN dias_inactivo >= 90 THEN 'Inactivo' ELSE 'Activo' END AS estado
    FROM parsed_rows
),
user_rows AS (SELECT * FROM classified_rows WHERE sheet = 'current'),
accounts AS (
    SELECT * FROM user_rows QUALIFY src_pos = min(src_pos) OVER (PARTITION BY id_usuario)
),
export_accounts AS (
    SELECT * FROM classified_rows WHERE sheet = 'history'
    QUALIFY src_pos = min(src_pos) OVER (PARTITION BY export_date, id_usuario)
),
exports AS (
    SELECT export_date, row_number() OVER (ORDER BY export_date) AS export_no,
           lead(export_date) OVER (ORDER BY export_date) AS next_date
    FROM (SELECT DISTINCT export_date FROM roster_history)
),
transitions AS (
    SELECT from_date, to_date, coalesce(a.estado, 'Ausente') AS from_estado,
           coalesce(b.estado, 'Ausente') AS to_estado, count(*) AS n_accounts
    FROM (
        SELECT e.export_date AS from_date, next_date AS to_date, id_usuario, estado
        FROM exports e JOIN export_accounts x ON x.export_date = e.export_date
    ) a
    FULL JOIN (
        SELECT e.export_date AS from_date, next_date AS to_date, id_usuario, estado
        FROM exports e JOIN export_accounts x ON x.export_date = e.next_date
    ) b USING (from_date, to_date, id_usuario)
    WHERE to_date IS NOT NULL AND id_usuario IS NOT NULL
    GROUP BY ALL
),
managers AS (
    SELECT id_jefatura, nombre AS nombre_jefatura,
           lower(trim(correo, (SELECT chars FROM white_space))) AS correo_jefatura
    FROM managers_raw WHERE id_jefatura IS NOT NULL
    QUALIFY src_pos = min(src_pos) OVER (PARTITION BY id_jefatura)
),
bosses AS (
    SELECT m.id_jefatura, boss.id_jefatura AS boss_id
    FROM managers m
    LEFT JOIN accounts a ON a.id_usuario = m.id_jefatura
    LEFT JOIN managers boss ON boss.id_jefatura = nullif(a.id_jefatura, m.id_jefatura)
),
ledgers AS (
    SELECT *, lower(trim(correo, (SELECT chars FROM white_space))) AS cleaned
    FROM (
        SELECT 'user' AS kind, correo FROM user_ledger
        UNION ALL
        SELECT 'manager', correo FROM manager_ledger
    )
),
candidates AS (
    SELECT src_pos, id_usuario, nombre, correo, ultimo_login, id_jefatura, dias_inactivo, estado,
           nombre_jefatura, correo_jefatura
    FROM accounts LEFT JOIN managers USING (id_jefatura)
    WHERE estado <> 'Activo'
),
envelopes AS (
    SELECT *, CASE
        WHEN coalesce(recipient, '') = '' THEN 'unroutable'
        WHEN EXISTS (FROM ledgers l WHERE l.kind = e.kind AND l.correo = e.recipient) THEN 'skipped'
        ELSE 'due' END AS route
    FROM (
        SELECT 'user' AS kind, id_usuario AS entity_id, correo AS recipient, src_pos FROM candidates
        UNION
        SELECT 'manager', id_jefatura, correo_jefatura, NULL FROM candidates
        WHERE id_jefatura IS NOT NULL
    ) e
),
outcomes AS (
    SELECT run_date, kind, entity_id,
           last(recipient ORDER BY attempted_at, receipt_id) AS recipient,
           count(DISTINCT receipt_id) AS n_attempts,
           CASE WHEN bool_or(ok) THEN 'sent' WHEN bool_or(NOT ok) THEN 'failed'
                ELSE 'pending' END AS outcome,
           min(attempted_at) FILTER (ok) AS sent_at,
           last(error_text ORDER BY attempted_at, receipt_id) FILTER (NOT ok) AS last_error
    FROM receipts GROUP BY run_date, kind, entity_id
),
notices AS (
    SELECT run_date, entity_id AS id_usuario, sent_at FROM outcomes
    WHERE kind = 'user' AND outcome = 'sent' AND entity_id IS NOT NULL
),
outbox AS (
    SELECT e.kind, e.entity_id, e.recipient, src_pos, coalesce(o.outcome, 'pending') AS outcome,
           sent_at, last_error
    FROM envelopes e
    LEFT JOIN (FROM outcomes WHERE run_date = DATE '2025-06-30') o
        ON o.kind = e.kind AND o.entity_id IS NOT DISTINCT FROM e.entity_id
    WHERE route = 'due'
),
-- Each candidate twice: with names as typed, and with names escaped for HTML.
shown_candidates AS (
    SELECT *, concat('<tr><td>', id_usuario, '</td><td>', nombre, '</td><td>', dias_inactivo,
                     '</td><td>', estado, '</td></tr>') AS row_html
    FROM (
        SELECT false AS escaped, * FROM candidates
        UNION ALL BY NAME
        SELECT true AS escaped, * EXCLUDE (nombre, nombre_jefatura),
               replace(replace(replace(replace(replace(COLUMNS('^nombre.*'),
                   '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&#34;'), '''', '&#39;') AS "\0"
        FROM candidates
    )
),
digests AS (
    SELECT escaped, id_jefatura, correo_jefatura,
           coalesce(nullif(min(nombre_jefatura), ''), 'Jefatura ' || id_jefatura) AS greeting,
           count(*) AS n_usuarios, string_agg(row_html, '' ORDER BY src_pos) AS filas_html
    FROM shown_candidates WHERE id_jefatura IS NOT NULL
    GROUP BY escaped, id_jefatura, correo_jefatura
),
template_pieces AS (
    SELECT kind, generate_subscripts(texts, 1) AS piece_no, unnest(texts) AS piece,
           unnest(regexp_extract_all(template_html, '\{\{ *(\w+) *\}\}', 1)) AS placeholder
    FROM (
        SELECT *, string_split_regex(template_html, '\{\{ *\w+ *\}\}') AS texts FROM mail_templates
    )
),
bodies AS (
    SELECT escaped, kind, entity_id,
           string_agg(concat(piece, fields[placeholder]), '' ORDER BY piece_no) AS body_html
    FROM (
        SELECT escaped, 'user' AS kind, id_usuario AS entity_id, MAP {
            'NOMBRE_USUARIO': nombre, 'DIAS_INACTIVO': dias_inactivo::TEXT, 'ESTADO': estado,
            'FECHA_LIMITE': '14/07/2025', 'NOMBRE_JEFATURA': nombre_jefatura,
            'BANNER_CID': 'bannerimage'} AS fields
        FROM shown_candidates
        UNION ALL
        SELECT escaped, 'manager', id_jefatura, MAP {
            'NOMBRE_JEFATURA': greeting, 'N_ENVIADOS': n_usuarios::TEXT,
            'FILAS_TABLA': filas_html, 'BANNER_CID': 'bannerimage'}
        FROM digests
    ) JOIN template_pieces USING (kind)
    GROUP BY escaped, kind, entity_id
),
rendered_outbox AS (
    SELECT o.*, escaped, body_html
    FROM outbox o JOIN bodies b ON b.kind = o.kind AND b.entity_id IS NOT DISTINCT FROM o.entity_id
),
sign_ins AS (
    SELECT *, lead(login_at) OVER (PARTITION BY id_usuario ORDER BY login_at) AS next_at
    FROM (
        SELECT DISTINCT id_usuario, login_at FROM logins
        WHERE id_usuario IS NOT NULL AND login_at IS NOT NULL
    )
)
