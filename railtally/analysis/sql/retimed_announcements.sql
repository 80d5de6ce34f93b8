-- uses: ranked_versions
WITH seen AS (
    SELECT
        train_ident, location_signature, activity_type, advertised_time,
        epoch_us(advertised_time) AS micros,
        min(load_seq) AS first_load,
        max(load_seq) AS last_load,
        bool_or(age = 1 AND actual_time IS NULL AND canceled IS NOT TRUE) AS is_pending
    FROM ranked_versions
    GROUP BY ALL
)
SELECT
    train_ident AS advertised_train_ident, location_signature, activity_type,
    stale.advertised_time AS advertised_time_at_location,
    fresh.advertised_time AS new_advertised_time,
    fresh.micros // 60000000 - stale.micros // 60000000 AS shift_minutes
FROM seen stale JOIN seen fresh USING (train_ident, location_signature, activity_type)
WHERE stale.is_pending AND fresh.first_load > stale.last_load
    AND abs(fresh.micros - stale.micros) <= 180 * 6e7
QUALIFY row_number() OVER (
    PARTITION BY train_ident, location_signature, activity_type, stale.micros
    ORDER BY abs(fresh.micros - stale.micros), fresh.micros
) = 1
