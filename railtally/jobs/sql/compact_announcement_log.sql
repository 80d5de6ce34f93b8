-- uses: compared_versions
WITH counted AS (
    SELECT advertised_time_at_location, true AS is_input FROM announcement_log
    UNION ALL BY NAME
    SELECT
        advertised_time_at_location,
        number = 1 AS is_first,
        content IS DISTINCT FROM lag(content) OVER (PARTITION BY merge_key ORDER BY number) AS is_kept
    FROM compared_versions
)
SELECT
    CAST(timezone('Europe/Stockholm', advertised_time_at_location) AS DATE) AS operating_day,
    count(is_input) AS n_rows_before,
    count() FILTER (is_kept) AS n_rows_after,
    count() FILTER (is_first) AS n_keys
FROM counted
GROUP BY ALL
