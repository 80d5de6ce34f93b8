-- uses: timed_announcements
SELECT
    location_signature,
    CAST(isodow(operating_day) AS INTEGER) AS iso_weekday,
    CAST(hour(timezone('Europe/Stockholm', advertised_time)) AS INTEGER) AS local_hour,
    count() AS n_passages,
    count(DISTINCT (train_ident, operating_day)) AS n_train_days,
    count(delay_minutes) AS n_measured,
    avg(delay_minutes) AS mean_delay,
    count() FILTER (delay_minutes <= 5) / nullif(count(delay_minutes), 0) AS on_time_share
FROM timed_announcements
GROUP BY ALL
