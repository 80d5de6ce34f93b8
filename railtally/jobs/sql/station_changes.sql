-- uses: ingest_stations, signature_uses
SELECT
    b.location_signature,
    a.advertised_location_name AS old_name,
    b.advertised_location_name AS new_name,
    a.location_signature IS NULL AS is_added,
    NOT is_added AND old_name IS DISTINCT FROM new_name AS is_renamed,
    NOT is_added AND a.geometry__wgs84 IS DISTINCT FROM b.geometry__wgs84 AS is_moved,
    a.deleted IS FALSE AND b.deleted IS NOT FALSE AS is_deleted,
    NOT is_added AND a.deleted IS NOT FALSE AND b.deleted IS FALSE AS is_restored,
    if(
        if(a.deleted IS FALSE, old_name, NULL) IS DISTINCT FROM if(b.deleted IS FALSE, new_name, NULL),
        coalesce(n_passages, 0),
        0
    ) AS n_outdated_passages
FROM (FROM ingest_stations EXCEPT FROM train_stations) AS b
LEFT JOIN train_stations AS a ON a.location_signature = b.location_signature
LEFT JOIN signature_uses ON signature = b.location_signature
