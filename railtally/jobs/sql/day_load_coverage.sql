-- uses: run_outcomes
WITH runs AS (
    SELECT *, date_trunc('day', timezone('Europe/Stockholm', started_at)) AS started_on FROM run_outcomes
), calendar AS (
    SELECT unnest(generate_series(min(started_on), max(started_on), INTERVAL 1 DAY)) AS midnight FROM runs
)
SELECT
    CAST(midnight AS DATE) AS operating_day,
    count(load_seq) AS n_runs,
    max(started_at) AS last_started_at,
    count() FILTER (started_on > midnight) = 0 AS needs_catch_up
FROM calendar
LEFT JOIN (SELECT * FROM runs WHERE outcome = 'loaded' AND 'announcements' IN wanted)
    ON timezone('Europe/Stockholm', midnight) >= window_start
    AND timezone('Europe/Stockholm', midnight) < window_end
GROUP BY midnight
