WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sized AS (
    SELECT *, least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
    UNION ALL
    SELECT *, unnest((SELECT list(DISTINCT least(len(words), 10)) FROM split WHERE is_item AND len(words) > 0))
    FROM split WHERE NOT is_item
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[first + 1 : first + width], ' ')
                   FOR first IN range(len(words) - width + 1)]) AS phrase
    FROM sized
), hits AS (
    SELECT document.id, item.id::VARCHAR AS item,
           unnest(range(document.start, document.start + document.width)) AS place
    FROM windows AS document JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT document.is_item
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
