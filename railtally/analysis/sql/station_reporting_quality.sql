-- uses: ranked_versions, current_announcements
WITH lags AS (
    SELECT
        location_signature,
        arg_max(epoch_us(fetched_at) // 1000000 - epoch_us(actual_time) // 1000000, age) AS lag_s
    FROM ranked_versions
    WHERE actual_time IS NOT NULL
    GROUP BY train_ident, location_signature, activity_type, advertised_time
), medians AS (
    SELECT location_signature, list(lag_s ORDER BY lag_s)[(count() + 1) // 2] AS median_lag_s
    FROM lags
    GROUP BY location_signature
)
SELECT
    location_signature,
    count() AS n_announcements,
    count(to_signature) AS n_with_destination,
    count(coalesce(product_name, operator)) AS n_with_metadata,
    count(estimated_time) AS n_with_estimate,
    count(actual_time) AS n_with_actual,
    n_with_destination + n_with_metadata + n_with_estimate = 0 AS is_sparse,
    median_lag_s
FROM current_announcements LEFT JOIN medians USING (location_signature)
GROUP BY location_signature, median_lag_s
