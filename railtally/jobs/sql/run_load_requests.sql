-- uses: run_outcomes, watched_records, county_stations
SELECT
    load_seq, outcome,
    (
        SELECT count(DISTINCT (
            advertised_train_ident, location_signature, activity_type, advertised_time_at_location
        ))
        FROM watched_records a
        WHERE a.load_seq = r.load_seq AND outcome = 'loaded' AND 'announcements' IN wanted
            AND advertised_time_at_location >= window_start AND advertised_time_at_location < window_end
    ) AS n_announcements,
    (
        SELECT count(DISTINCT location_signature)
        FROM county_stations s
        WHERE s.load_seq = r.load_seq AND outcome = 'loaded' AND 'stations' IN wanted
    ) AS n_stations
FROM run_outcomes r
