-- Every station record that has a code, from any county.
-- uses: opened_responses
WITH listed AS (
    SELECT load_seq, json_extract(result, '$.TrainStation[*]') AS records
    FROM opened_responses
    WHERE feed = 'stations' AND status = 'ok'
)
SELECT
    load_seq, record_seq,
    record ->> 'LocationSignature' AS location_signature,
    record ->> 'AdvertisedLocationName' AS advertised_location_name,
    record ->> '$.Geometry.WGS84' AS geometry__wgs84,
    TRY_CAST(record ->> 'Advertised' AS BOOLEAN) AS advertised,
    TRY_CAST(record ->> 'Deleted' AS BOOLEAN) AS deleted,
    CAST(record -> 'CountyNo' AS BIGINT[]) AS counties
FROM (SELECT load_seq, unnest(range(len(records))) AS record_seq, unnest(records) AS record FROM listed)
WHERE location_signature IS NOT NULL
