-- uses: compared_versions
WITH states AS (
    SELECT
        load_seq,
        count() AS n,
        arg_max(content, record_seq) AS now,
        lag(arg_max(content, record_seq)) OVER (PARTITION BY merge_key ORDER BY load_seq) AS earlier
    FROM compared_versions
    GROUP BY merge_key, load_seq
)
SELECT
    load_seq,
    CAST(sum(n) AS BIGINT) AS n_records,
    count() FILTER (earlier IS NULL) AS n_new,
    count() FILTER (earlier <> now) AS n_changed,
    count() FILTER (earlier = now) AS n_unchanged
FROM states
GROUP BY load_seq
