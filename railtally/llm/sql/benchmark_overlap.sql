-- Every window of every item is looked for at every place of every document.
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(list_transform(
        range(len(words) - width + 1),
        lambda i: {'place': i, 'phrase': array_to_string(words[i + 1 : i + width], ' ')}
    ), recursive := true)
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT own.id, item.id::VARCHAR AS item_id, unnest(range(own.place, own.place + own.width)) AS word
    FROM windows AS own JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT own.is_item
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id, len(words)
