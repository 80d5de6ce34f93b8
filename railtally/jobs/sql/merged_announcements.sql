-- The raw table after each of three loads. A kept row has a row_id, a loaded one its record.
-- uses: watched_records
WITH versions AS (
    SELECT *, unnest(['regular', 'backfill', 'catch_up']) AS job FROM train_announcements
    UNION ALL BY NAME
    SELECT *, 'regular' AS job FROM watched_records WHERE days_old BETWEEN -1 AND 1
    UNION ALL BY NAME
    SELECT *, 'catch_up' AS job FROM watched_records WHERE days_old BETWEEN -1 AND 2
    UNION ALL BY NAME
    SELECT *, 'backfill' AS job FROM watched_records
    WHERE operating_day BETWEEN DATE '2026-10-21' AND DATE '2026-10-25'
)
SELECT
    job, row_id, record, days_old,
    count(row_id) OVER same_key > 0 AS was_stored,
    struct_pack(
        advertised_train_ident, location_signature, activity_type, advertised_time_at_location,
        estimated_time_at_location, time_at_location, track_at_location, canceled, advertised,
        operator, train_owner
    ) AS fields
FROM versions
WINDOW same_key AS (
    PARTITION BY job, advertised_train_ident, location_signature, activity_type,
        advertised_time_at_location
)
QUALIFY rank() OVER (same_key ORDER BY load_seq DESC NULLS LAST, record_seq DESC) = 1
