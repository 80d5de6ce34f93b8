-- uses: typed_passages, station_names
SELECT
    train_ident, operating_day, location_signature,
    (SELECT name FROM station_names WHERE code = location_signature) AS station_name,
    activity_type, train_type, operator, product_name, from_signature,
    (SELECT name FROM station_names WHERE code = from_signature) AS from_name,
    to_signature,
    (SELECT name FROM station_names WHERE code = to_signature) AS to_name,
    direction, advertised_time, estimated_time, actual_time, effective_time, delay_minutes,
    track, canceled
FROM typed_passages
