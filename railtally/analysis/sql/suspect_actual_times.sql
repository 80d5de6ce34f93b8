-- uses: timed_announcements
SELECT
    train_ident, location_signature, activity_type, advertised_time, actual_time, delay_minutes,
    lag(delay_minutes) OVER run AS delay_before,
    lead(delay_minutes) OVER run AS delay_after
FROM timed_announcements
WHERE actual_time IS NOT NULL
WINDOW run AS (PARTITION BY train_ident ORDER BY advertised_time, activity_type, location_signature)
QUALIFY lag(advertised_time) OVER run >= advertised_time - INTERVAL 180 MINUTE
    AND lead(advertised_time) OVER run <= advertised_time + INTERVAL 180 MINUTE
    AND sign(delay_minutes - delay_before) = sign(delay_minutes - delay_after)
    AND abs(delay_minutes - delay_before) >= 45
    AND abs(delay_minutes - delay_after) >= 45
