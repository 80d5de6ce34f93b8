-- uses: feed_records
WITH leaves AS (
    SELECT
        load_seq,
        replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '', 'g'), '.', '__') AS path,
        CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END
            AS json_type
    FROM feed_records, json_tree(record) node
    WHERE node.type NOT IN ('OBJECT', 'ARRAY', 'NULL')
)
SELECT
    lower(regexp_replace(
        regexp_replace(path, '([A-Z])([A-Z][a-z])', '\1_\2', 'g'), '([a-z0-9])([A-Z])', '\1_\2', 'g'
    )) AS field_path,
    json_type, count() AS n_values, min(load_seq) AS first_load_seq, max(load_seq) AS last_load_seq
FROM leaves
GROUP BY ALL
