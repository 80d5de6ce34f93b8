-- uses: compared_versions
WITH changes AS (
    SELECT * FROM compared_versions
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY merge_key ORDER BY number)
), dated AS (
    SELECT
        number,
        number = max(number) OVER (PARTITION BY merge_key) AS is_last,
        CAST(timezone('Europe/Stockholm', advertised_time_at_location) AS DATE) AS operating_day,
        CAST(timezone('Europe/Stockholm', fetched_at) AS DATE) AS changed_on
    FROM changes
), ages AS (
    SELECT
        operating_day,
        CAST(changed_on - operating_day AS INTEGER) AS days_after,
        count() FILTER (number = 1) AS n_first_seen,
        count() FILTER (number > 1) AS n_revised,
        count() FILTER (is_last) AS n_settled
    FROM dated
    GROUP BY operating_day, days_after
)
SELECT
    *,
    (
        SELECT sum(n_settled) FILTER (b.days_after <= a.days_after) / sum(n_settled)
        FROM ages b
        WHERE b.operating_day = a.operating_day
    ) AS settled_share
FROM ages a
