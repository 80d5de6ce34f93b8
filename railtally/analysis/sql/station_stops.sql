-- uses: observed_pairs
SELECT
    location_signature, train_type, actual_time AS arrived_at, next_actual AS departed_at,
    epoch_us(next_advertised) // 1000000 - epoch_us(advertised_time) // 1000000 AS planned_s,
    epoch_us(next_actual) // 1000000 - epoch_us(actual_time) // 1000000 AS actual_s
FROM observed_pairs
WHERE activity_type = 'Ankomst' AND next_activity = 'Avgang' AND next_signature = location_signature
