WITH RECURSIVE
states AS (SELECT unnest(['Activo', 'Inactivo', 'Desactivado', 'Ausente']) AS estado),
observed AS (
    SELECT from_estado, to_estado,
           sum(n_accounts) / sum(sum(n_accounts)) OVER (PARTITION BY from_estado) AS chance
    FROM transitions
    WHERE from_estado <> 'Ausente'
    GROUP BY from_estado, to_estado
),
chances AS (
    FROM observed
    UNION ALL
    SELECT estado, estado, if(estado IN (SELECT from_estado FROM observed), 0, 1) FROM states
),
steps AS (
    SELECT 0 AS step_no, estado, count(id_usuario)::DOUBLE AS expected_accounts
    FROM states LEFT JOIN accounts USING (estado)
    GROUP BY estado
    UNION ALL
    SELECT step_no + 1, to_estado, sum(expected_accounts * chance)
    FROM steps JOIN chances ON from_estado = estado
    WHERE step_no < 6
    GROUP BY step_no, to_estado
)
SELECT * FROM steps
