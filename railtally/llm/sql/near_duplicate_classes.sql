-- Every pair of documents that share a shingle is measured, and links are followed to the end.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingled AS (
    SELECT doc_id, list_distinct(list_transform(
        range(least(len(words), greatest(len(words) - 3, 1))),
        lambda i: array_to_string(words[i + 1 : i + 4], ' '))) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM postings AS a JOIN postings AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
FROM shingled JOIN reached USING (doc_id)
GROUP BY ALL
