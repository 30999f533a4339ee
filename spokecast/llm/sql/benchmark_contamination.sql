WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(10, len(words)) AS width FROM split WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT kind, id, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda i: {'start': i, 'phrase': array_to_string(words[i:i + width - 1], ' ')}
    ), recursive := true)
    FROM split JOIN widths ON kind = 'document' OR width = least(10, len(words))
), hits AS (
    SELECT own.id, item.id::VARCHAR AS item_id, unnest(range(own.start, own.start + own.width)) AS word
    FROM windows own JOIN windows item USING (phrase)
    WHERE own.kind = 'document' AND item.kind = 'item'
), found AS (
    SELECT
        id,
        count(DISTINCT word) AS hit,
        count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id)
WHERE kind = 'document'
