WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
passages AS (
    SELECT is_item, id, start, list(word) OVER (
        PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM (SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
),
item_windows AS (
    SELECT id AS item_id, words FROM passages WHERE is_item AND (len(words) = 10 OR start = 1)
),
doc_windows AS (
    SELECT id, start, words[:size] AS words
    FROM passages JOIN (SELECT DISTINCT len(words) AS size FROM item_windows) ON size <= len(words)
    WHERE NOT is_item
),
hit_words AS (
    SELECT id, item_id::VARCHAR AS item_id, unnest(range(start, start + len(words))) AS position
    FROM doc_windows JOIN item_windows USING (words)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT position) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(position) > 0 AS contaminated
FROM texts LEFT JOIN hit_words USING (id) WHERE NOT is_item GROUP BY id
