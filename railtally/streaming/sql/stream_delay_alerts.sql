-- uses: ranked_versions
WITH delayed AS (
    SELECT
        *,
        epoch_us(coalesce(actual_time, estimated_time)) // 60000000
            - epoch_us(advertised_time) // 60000000 AS delay
    FROM ranked_versions
), reports AS (
    SELECT *, 'late' AS kind FROM delayed WHERE delay > 5
    UNION ALL
    SELECT *, 'cancelled' FROM delayed WHERE canceled
)
SELECT
    train_ident, CAST(timezone('Europe/Stockholm', advertised_time) AS DATE) AS operating_day, kind,
    first(fetched_at ORDER BY load_seq, record_seq) AS raised_at,
    first(location_signature ORDER BY load_seq, record_seq) AS location_signature,
    first(delay ORDER BY load_seq, record_seq) AS delay_minutes,
    min(age) = 1 AS still_active
FROM reports
GROUP BY ALL
