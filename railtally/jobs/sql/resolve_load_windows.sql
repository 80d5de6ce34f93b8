WITH arguments AS (
    SELECT
        *,
        nullif(from_date, '') AS first_text,
        nullif(to_date, '') AS last_text,
        CAST(timezone('Europe/Stockholm', started_at) AS DATE) AS today,
        if(first_text IS NULL, try(today - coalesce(days_back, 1)), TRY_CAST(first_text AS DATE))
            AS first_day,
        if(last_text IS NULL, today + 1, TRY_CAST(last_text AS DATE)) AS last_day
    FROM load_runs
)
SELECT
    load_seq,
    CASE
        WHEN feeds NOT IN ('announcements', 'stations', 'all') THEN 'bad_feeds'
        WHEN (first_text IS NULL) <> (last_text IS NULL) THEN 'half_range'
        WHEN first_text IS NOT NULL AND days_back IS NOT NULL THEN 'conflict'
        WHEN first_text <> CAST(first_day AS TEXT) OR last_text <> CAST(last_day AS TEXT) THEN 'bad_date'
        WHEN first_day BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'
            AND last_day BETWEEN DATE '0001-01-01' AND DATE '9999-12-30' THEN 'ok'
        ELSE 'bad_date'
    END AS status,
    timezone('Europe/Stockholm', CAST(if(status = 'ok', first_day, NULL) AS TIMESTAMP)) AS window_start,
    timezone('Europe/Stockholm', CAST(if(status = 'ok', last_day + 1, NULL) AS TIMESTAMP)) AS window_end,
    (epoch_us(window_end) - epoch_us(window_start)) // 3600000000 AS window_hours
FROM arguments
