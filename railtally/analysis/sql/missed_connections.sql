-- uses: timed_announcements
WITH changes AS (
    SELECT
        a.location_signature, a.operating_day, d.train_ident AS onward, d.canceled,
        coalesce(d.effective_time, d.advertised_time) < a.actual_time + INTERVAL 2 MINUTE AS too_soon
    FROM (
        SELECT *, epoch_us(advertised_time) AS micros FROM timed_announcements
        WHERE is_advertised AND activity_type = 'Ankomst'
            AND actual_time IS NOT NULL AND canceled IS NOT TRUE
    ) a
    LEFT JOIN (
        SELECT *, epoch_us(advertised_time) AS micros, micros // 3600000000 - unnest([0, 1]) AS hours
        FROM timed_announcements
        WHERE is_advertised AND activity_type = 'Avgang'
    ) d
        ON d.location_signature = a.location_signature AND d.hours = a.micros // 3600000000
        AND d.train_ident <> a.train_ident AND d.micros - a.micros BETWEEN 5 * 6e7 AND 30 * 6e7
    QUALIFY row_number() OVER (
        PARTITION BY a.train_ident, a.location_signature, a.micros ORDER BY d.micros, d.train_ident
    ) = 1
)
SELECT
    location_signature, operating_day,
    count() AS n_arrivals,
    count(onward) AS n_connections,
    count() FILTER (canceled) AS n_cancelled,
    count() FILTER (canceled IS NOT TRUE AND too_soon) AS n_missed
FROM changes
GROUP BY ALL
