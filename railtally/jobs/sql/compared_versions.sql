-- Each distinct row of the log with its number in version order and all that it says.
SELECT
    *,
    (advertised_train_ident, location_signature, activity_type, advertised_time_at_location) AS merge_key,
    to_json((epoch_us(estimated_time_at_location), epoch_us(time_at_location), track_at_location, canceled))
        AS state,
    to_json((
        state, advertised, operator, train_owner,
        from_location, to_location, product_information, type_of_traffic
    )) AS content,
    row_number() OVER (PARTITION BY merge_key ORDER BY load_seq, record_seq) AS number
FROM (SELECT DISTINCT * FROM announcement_log)
