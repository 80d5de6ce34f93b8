-- uses: merged_announcements
SELECT
    CAST(timezone('Europe/Stockholm', fields.advertised_time_at_location) AS DATE) AS operating_day,
    fields.location_signature,
    count() AS n_rows,
    count(record) AS n_loaded,
    count() FILTER (days_old = 2) AS n_recovered,
    count(fields.time_at_location) AS n_with_actual
FROM merged_announcements
WHERE job = 'catch_up'
GROUP BY ALL
