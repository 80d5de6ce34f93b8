-- uses: observed_pairs
SELECT
    train_ident, operating_day, train_type,
    location_signature AS dep_signature, advertised_time AS dep_advertised,
    actual_time AS dep_actual, delay_minutes AS dep_delay,
    next_signature AS arr_signature, next_advertised AS arr_advertised,
    next_actual AS arr_actual, next_delay AS arr_delay,
    epoch_us(next_actual) // 1000000 - epoch_us(actual_time) // 1000000 AS run_seconds
FROM observed_pairs
WHERE activity_type = 'Avgang' AND next_signature <> location_signature
