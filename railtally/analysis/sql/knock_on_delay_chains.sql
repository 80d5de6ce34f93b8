-- uses: timed_announcements
WITH RECURSIVE queued AS (
    SELECT
        *,
        lag({'train': train_ident, 'day': operating_day, 'left_at': actual_time, 'delay': delay_minutes})
            OVER (
                PARTITION BY location_signature, track ORDER BY actual_time, train_ident, advertised_time
            ) AS ahead
    FROM timed_announcements
    WHERE activity_type = 'Avgang' AND canceled IS NOT TRUE
        AND actual_time IS NOT NULL AND track IS NOT NULL
), onsets AS (
    SELECT
        *,
        ahead.delay > 5 AND ahead.train <> train_ident AND ahead.left_at < actual_time
            AND ahead.left_at >= actual_time - INTERVAL 20 MINUTE AS has_cause
    FROM queued
    WHERE delay_minutes > 5
    QUALIFY row_number() OVER (
        PARTITION BY train_ident, operating_day ORDER BY actual_time, location_signature, advertised_time
    ) = 1
), chains (train_ident, operating_day, onset_signature, root_train_ident, root_day, depth) AS (
    SELECT train_ident, operating_day, location_signature, train_ident, operating_day, CAST(0 AS BIGINT)
    FROM onsets
    WHERE has_cause IS NOT TRUE
    UNION ALL
    SELECT o.train_ident, o.operating_day, o.location_signature, root_train_ident, root_day, depth + 1
    FROM onsets o JOIN chains c ON o.ahead.train = c.train_ident AND o.ahead.day = c.operating_day
    WHERE has_cause
)
SELECT * FROM chains
