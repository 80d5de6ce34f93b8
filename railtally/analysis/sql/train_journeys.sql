-- uses: timed_announcements
WITH ordered AS (
    SELECT
        *,
        row_number() OVER run AS number,
        advertised_time - INTERVAL 180 MINUTE > lag(advertised_time) OVER run AS opens
    FROM timed_announcements
    WINDOW run AS (PARTITION BY train_ident ORDER BY advertised_time, activity_type, location_signature)
), numbered AS (
    SELECT *, count() FILTER (opens) OVER (PARTITION BY train_ident ORDER BY number) AS journey
    FROM ordered
)
SELECT
    train_ident,
    min(advertised_time) AS start_time, arg_min(location_signature, number) AS start_signature,
    max(advertised_time) AS end_time, arg_max(location_signature, number) AS end_signature,
    count() AS n_passages, count(DISTINCT location_signature) AS n_stations,
    arg_min(delay_minutes, number) AS first_delay, arg_max(delay_minutes, number) AS last_delay,
    max(delay_minutes) AS worst_delay
FROM numbered
GROUP BY train_ident, journey
