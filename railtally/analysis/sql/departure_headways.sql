-- uses: timed_announcements
WITH departures AS (
    SELECT
        location_signature, to_signature, operating_day, advertised_time,
        epoch_us(advertised_time) // 60000000 - lag(epoch_us(advertised_time) // 60000000) OVER (
            PARTITION BY location_signature, to_signature, operating_day ORDER BY advertised_time
        ) AS headway
    FROM timed_announcements
    WHERE activity_type = 'Avgang' AND canceled IS NOT TRUE AND to_signature IS NOT NULL
)
SELECT
    location_signature, to_signature, operating_day,
    count() AS n_departures,
    min(advertised_time) AS first_departure, max(advertised_time) AS last_departure,
    min(headway) AS min_headway, avg(headway) AS mean_headway, max(headway) AS max_headway
FROM departures
GROUP BY ALL
