-- uses: current_announcements, station_names
SELECT
    location_signature,
    CAST(row_number() OVER (
        PARTITION BY location_signature ORDER BY expected_time, train_ident, advertised_time
    ) AS INTEGER) AS place,
    train_ident, advertised_time, expected_time, name AS to_name, track, canceled
FROM (SELECT *, coalesce(estimated_time, advertised_time) AS expected_time FROM current_announcements)
LEFT JOIN station_names ON code = to_signature
WHERE activity_type = 'Avgang' AND actual_time IS NULL
    AND expected_time >= (SELECT max(fetched_at) FROM announcement_log)
QUALIFY place <= 10
