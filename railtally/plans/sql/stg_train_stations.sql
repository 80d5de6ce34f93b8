-- uses: raw_stations
WITH runs AS (
    SELECT
        *,
        regexp_extract_all(geometry__wgs84, 'POINT \(([-0-9.]+) ', 1) AS after_opening,
        regexp_extract_all(geometry__wgs84, ' ([-0-9.]+)\)', 1) AS before_closing
    FROM raw_stations
)
SELECT
    location_signature, advertised_location_name AS station_name, advertised AS is_advertised,
    TRY_CAST(after_opening[1] AS DOUBLE) AS longitude,
    TRY_CAST(before_closing[1] AS DOUBLE) AS latitude
FROM runs
WHERE deleted IS FALSE
