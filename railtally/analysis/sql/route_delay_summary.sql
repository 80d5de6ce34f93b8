-- uses: fct_train_passages
SELECT
    * EXCLUDE (delays),
    delays[(n_measured * 50 + 99) // 100] AS p50_delay,
    delays[(n_measured * 90 + 99) // 100] AS p90_delay,
    delays[(n_measured * 99 + 99) // 100] AS p99_delay
FROM (
    SELECT
        from_signature, to_signature, from_name, to_name,
        count(DISTINCT (train_ident, operating_day)) AS n_train_days,
        count(delay_minutes) AS n_measured,
        list(delay_minutes ORDER BY delay_minutes NULLS LAST) AS delays
    FROM fct_train_passages
    WHERE from_signature IS NOT NULL AND to_signature IS NOT NULL
    GROUP BY ALL
)
