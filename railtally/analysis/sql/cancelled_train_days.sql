-- uses: typed_passages
SELECT
    train_ident, operating_day, train_type, n_passages,
    len(stations) AS n_cancelled_passages,
    if(len(stations) = n_passages, 'whole', 'partial') AS extent,
    stations[1] AS first_signature,
    stations[-1] AS last_signature
FROM (
    SELECT
        train_ident, operating_day, train_type,
        count() AS n_passages,
        list(location_signature ORDER BY advertised_time, activity_type, location_signature)
            FILTER (canceled) AS stations
    FROM typed_passages
    GROUP BY ALL
)
WHERE len(stations) > 0
