-- uses: ranked_versions
SELECT
    location_signature, to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS hour_start,
    count() AS n_records, count(estimated_time) AS n_with_estimate,
    count(actual_time) AS n_with_actual, count() FILTER (canceled) AS n_cancelled
FROM ranked_versions
GROUP BY ALL
