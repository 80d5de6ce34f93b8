-- Every distinct row of the log in staging form; age 1 is an announcement's newest version.
-- uses: polls
SELECT
    load_seq, record_seq, fetched_at,
    advertised_train_ident AS train_ident, location_signature, activity_type,
    advertised AS is_advertised, operator, train_owner,
    product_information[1].description AS product_name,
    type_of_traffic[1].description AS traffic_type,
    from_location[1].location_name AS from_signature,
    to_location[1].location_name AS to_signature,
    advertised_time_at_location AS advertised_time,
    estimated_time_at_location AS estimated_time,
    time_at_location AS actual_time,
    track_at_location AS track, canceled,
    row_number() OVER (
        PARTITION BY advertised_train_ident, location_signature, activity_type,
            advertised_time_at_location
        ORDER BY load_seq DESC, record_seq DESC
    ) AS age
FROM (SELECT DISTINCT * FROM polls)
