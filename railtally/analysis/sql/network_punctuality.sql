-- uses: timed_announcements
SELECT
    ['station_day', 'station', 'day', 'network'][grouping(location_signature, operating_day) + 1]
        AS grain,
    location_signature, operating_day,
    count(DISTINCT train_ident) AS n_trains,
    count() AS n_passages,
    count() FILTER (canceled) AS n_cancelled_passages,
    count(delay_minutes) AS n_measured,
    avg(delay_minutes) AS mean_delay,
    count() FILTER (delay_minutes <= 5) / nullif(n_measured, 0) AS on_time_share,
    max(delay_minutes) AS worst_delay
FROM timed_announcements
GROUP BY CUBE (location_signature, operating_day)
