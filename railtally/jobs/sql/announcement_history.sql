-- uses: compared_versions
WITH changes AS (
    SELECT *, count() OVER (PARTITION BY merge_key) AS total
    FROM compared_versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY merge_key ORDER BY number)
)
SELECT
    advertised_train_ident, location_signature, activity_type, advertised_time_at_location,
    CAST(row_number() OVER revisions AS INTEGER) AS revision,
    estimated_time_at_location, time_at_location, track_at_location, canceled,
    coalesce(lead(number) OVER revisions, total + 1) - number AS n_versions,
    fetched_at AS valid_from,
    lead(fetched_at) OVER revisions AS valid_to
FROM changes
WINDOW revisions AS (PARTITION BY merge_key ORDER BY number)
