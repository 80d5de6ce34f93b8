-- uses: train_legs
WITH RECURSIVE links AS (
    SELECT dep_signature, arr_signature, min(minutes) AS minutes
    FROM (
        SELECT *, epoch_us(arr_advertised) // 60000000 - epoch_us(dep_advertised) // 60000000 AS minutes
        FROM train_legs
    )
    WHERE minutes > 0
    GROUP BY ALL
), walks (station, minutes, n_links) AS (
    SELECT 'Srp', CAST(0 AS BIGINT), CAST(0 AS BIGINT)
    UNION ALL
    SELECT arr_signature, min(walks.minutes + links.minutes), n_links + 1
    FROM walks JOIN links ON dep_signature = station
    WHERE n_links < (SELECT count(DISTINCT arr_signature) FROM links)
    GROUP BY ALL
)
SELECT
    station AS location_signature, min(minutes) AS ride_minutes,
    first(n_links ORDER BY minutes, n_links) AS n_links
FROM walks
GROUP BY station
