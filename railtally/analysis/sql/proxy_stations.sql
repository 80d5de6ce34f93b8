-- uses: stg_train_stations, timed_announcements
WITH places AS (
    SELECT
        location_signature AS code, station_name, radians(longitude) AS lon, radians(latitude) AS lat,
        (
            SELECT count(delay_minutes) FROM timed_announcements p
            WHERE p.location_signature = s.location_signature
        ) AS n_measured,
        is_advertised
    FROM stg_train_stations s
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
), candidates AS (
    SELECT * FROM places WHERE is_advertised AND n_measured > 0
)
SELECT p.code AS location_signature, nearest.*
FROM (SELECT * FROM places ANTI JOIN candidates USING (code)) p
JOIN LATERAL (
    SELECT
        c.code AS proxy_signature,
        c.station_name AS proxy_name,
        2 * 6371 * asin(least(1, sqrt(
            sin((c.lat - p.lat) / 2) ** 2 + cos(c.lat) * cos(p.lat) * sin((c.lon - p.lon) / 2) ** 2
        ))) AS distance_km,
        c.n_measured
    FROM candidates c
    ORDER BY round(distance_km * 1000), c.code
    LIMIT 1
) nearest ON true
