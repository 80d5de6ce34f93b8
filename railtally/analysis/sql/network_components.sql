-- uses: train_legs
WITH RECURSIVE neighbours (operating_day, a, b) AS (
    SELECT DISTINCT
        operating_day, unnest([dep_signature, arr_signature]), unnest([arr_signature, dep_signature])
    FROM train_legs
), reached (operating_day, station, origin) AS (
    SELECT operating_day, a, a FROM neighbours GROUP BY operating_day, a HAVING a < min(b)
    UNION
    SELECT operating_day, b, origin
    FROM reached JOIN neighbours USING (operating_day)
    WHERE a = station AND b > origin
)
SELECT
    operating_day, station AS location_signature, min(origin) AS component,
    count() OVER (PARTITION BY operating_day, min(origin)) AS n_stations
FROM reached
GROUP BY operating_day, station
