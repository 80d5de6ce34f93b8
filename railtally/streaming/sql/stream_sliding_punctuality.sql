-- uses: timed_announcements
SELECT
    location_signature, to_timestamp(quarters * 900) AS window_start,
    count() AS n_measured, count() FILTER (delay_minutes <= 5) AS n_on_time,
    max(delay_minutes) AS worst_delay
FROM (
    SELECT *, epoch_us(advertised_time) // 900000000 - unnest(range(4)) AS quarters
    FROM timed_announcements
    WHERE delay_minutes IS NOT NULL
)
GROUP BY ALL
