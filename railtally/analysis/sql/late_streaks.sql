-- uses: timed_announcements
WITH measured_days AS (
    SELECT
        train_ident, operating_day, max(delay_minutes) AS worst,
        row_number() OVER (PARTITION BY train_ident ORDER BY operating_day) AS number
    FROM timed_announcements
    WHERE delay_minutes IS NOT NULL
    GROUP BY train_ident, operating_day
), late_days AS (
    SELECT *, number - row_number() OVER (PARTITION BY train_ident ORDER BY operating_day) AS streak
    FROM measured_days
    WHERE worst > 5
)
SELECT
    train_ident, min(operating_day) AS first_day, max(operating_day) AS last_day,
    count() AS n_days, max(worst) AS worst_delay
FROM late_days
GROUP BY train_ident, streak
HAVING count() >= 3
