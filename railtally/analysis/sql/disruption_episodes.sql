-- uses: timed_announcements
WITH late AS (
    SELECT
        *,
        effective_time - INTERVAL 30 MINUTE
            > lag(effective_time) OVER (PARTITION BY location_signature ORDER BY effective_time) AS opens
    FROM timed_announcements
    WHERE delay_minutes > 10
), numbered AS (
    SELECT
        *, count() FILTER (opens) OVER (PARTITION BY location_signature ORDER BY effective_time) AS episode
    FROM late
)
SELECT
    location_signature, min(effective_time) AS started_at, max(effective_time) AS ended_at,
    count(DISTINCT train_ident) AS n_trains, count() AS n_passages,
    CAST(sum(delay_minutes) AS BIGINT) AS total_delay, max(delay_minutes) AS worst_delay
FROM numbered
GROUP BY location_signature, episode
HAVING n_trains >= 3
