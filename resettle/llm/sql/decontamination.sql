WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
),
split AS (
    SELECT row_number() OVER () AS text_id, doc_id, item_id, is_item,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
words AS (
    SELECT * EXCLUDE (words), len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
runs AS MATERIALIZED (
    SELECT *, string_agg(word || ' ', '') OVER (PARTITION BY text_id ORDER BY place
                                                ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
),
found AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.place, d.place + 10)) AS place
    FROM runs d JOIN runs i USING (run) WHERE NOT d.is_item AND i.is_item AND i.place + 9 <= i.n
    UNION ALL
    SELECT d.doc_id, i.item_id, unnest(range(d.place, d.place + i.n))
    FROM runs d JOIN runs i USING (word)
    WHERE NOT d.is_item AND i.is_item AND i.n < 10 AND i.place = 1 AND starts_with(d.run, i.run)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM found GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE NOT is_item
