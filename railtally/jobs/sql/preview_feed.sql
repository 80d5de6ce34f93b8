-- uses: read_announcement_responses
SELECT
    CAST(row_number() OVER (ORDER BY advertised_time_at_location, load_seq, record_seq) AS INTEGER)
        AS place,
    load_seq, record_seq,
    advertised_train_ident, location_signature, activity_type, advertised_time_at_location,
    count() OVER () AS n_records
FROM read_announcement_responses
QUALIFY place <= 5
