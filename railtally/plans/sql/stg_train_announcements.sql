-- uses: stored_elements
WITH firsts AS (
    SELECT
        parent_id AS row_id,
        min(description) FILTER (list_name = 'product_information') AS product_name,
        min(description) FILTER (list_name = 'type_of_traffic') AS traffic_type,
        min(location_name) FILTER (list_name = 'from_location') AS from_signature,
        min(location_name) FILTER (list_name = 'to_location') AS to_signature
    FROM stored_elements
    WHERE list_idx = 0
    GROUP BY parent_id
)
SELECT
    advertised_train_ident AS train_ident, location_signature, activity_type,
    advertised AS is_advertised, operator, train_owner,
    firsts.* EXCLUDE (row_id),
    advertised_time_at_location AS advertised_time,
    estimated_time_at_location AS estimated_time,
    time_at_location AS actual_time,
    track_at_location AS track, canceled
FROM train_announcements LEFT JOIN firsts USING (row_id)
