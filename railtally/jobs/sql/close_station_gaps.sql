-- uses: ingest_stations, station_records, signature_uses
SELECT
    signature,
    CASE WHEN load_seq IS NULL THEN 'unknown' WHEN NOT deleted THEN 'closed' ELSE 'not_live' END
        AS outcome,
    advertised_location_name AS station_name,
    list_min(counties) AS county_no,
    n_passages
FROM signature_uses LEFT JOIN station_records ON location_signature = signature
WHERE signature NOT IN (SELECT location_signature FROM ingest_stations WHERE NOT deleted)
QUALIFY row_number() OVER (PARTITION BY signature ORDER BY load_seq DESC, record_seq DESC) = 1
