SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 60000000 AS silent_minutes
FROM (
    SELECT
        location_signature,
        fetched_at AS silent_from,
        lead(fetched_at) OVER (PARTITION BY location_signature ORDER BY fetched_at) AS silent_until
    FROM announcement_log
)
WHERE silent_until > silent_from + INTERVAL 60 MINUTE
    AND CAST(timezone('Europe/Stockholm', silent_from) AS DATE)
        = CAST(timezone('Europe/Stockholm', silent_until) AS DATE)
