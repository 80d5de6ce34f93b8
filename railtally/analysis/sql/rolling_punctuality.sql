-- uses: timed_announcements
SELECT
    d.location_signature, d.operating_day,
    count(DISTINCT p.operating_day) AS n_days,
    count(DISTINCT train_ident) AS n_trains,
    count(delay_minutes) AS n_measured,
    avg(delay_minutes) AS mean_delay,
    count() FILTER (delay_minutes <= 5) / nullif(count(delay_minutes), 0) AS on_time_share
FROM (SELECT DISTINCT location_signature, operating_day FROM timed_announcements) d
JOIN timed_announcements p
    ON p.location_signature = d.location_signature
    AND p.operating_day BETWEEN d.operating_day - 6 AND d.operating_day
GROUP BY ALL
