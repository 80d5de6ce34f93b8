-- uses: read_announcement_responses
SELECT *
FROM read_announcement_responses
QUALIFY row_number() OVER (
    PARTITION BY advertised_train_ident, location_signature, activity_type, advertised_time_at_location
    ORDER BY load_seq DESC, record_seq DESC
) = 1
