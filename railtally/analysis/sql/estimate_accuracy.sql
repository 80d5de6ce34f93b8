-- uses: ranked_versions
WITH forecasts AS (
    SELECT
        v.location_signature,
        epoch_us(t.actual_time) // 1000000 - epoch_us(v.fetched_at) // 1000000 AS lead_s,
        epoch_us(v.estimated_time) // 1000000 - epoch_us(t.actual_time) // 1000000 AS error_s
    FROM ranked_versions v
    JOIN ranked_versions t USING (train_ident, location_signature, activity_type, advertised_time)
    WHERE t.age = 1 AND t.actual_time > v.fetched_at
        AND v.estimated_time IS NOT NULL AND v.actual_time IS NULL
)
SELECT
    location_signature,
    CASE WHEN lead_s >= 3600 THEN 60 WHEN lead_s >= 1800 THEN 30 WHEN lead_s >= 600 THEN 10 ELSE 0 END
        AS lead_from_min,
    count() AS n_forecasts,
    avg(error_s) AS mean_error_s,
    avg(abs(error_s)) AS mean_abs_error_s,
    count() FILTER (abs(error_s) <= 120) / count() AS share_within_2min
FROM forecasts
GROUP BY ALL
