-- uses: merged_announcements, merged_elements
SELECT
    m.fields.advertised_train_ident AS train_ident,
    m.fields.location_signature, m.fields.activity_type, m.fields.operator, m.fields.train_owner,
    m.fields.advertised_time_at_location AS advertised_time,
    m.fields.estimated_time_at_location AS estimated_time,
    m.fields.time_at_location AS actual_time,
    m.fields.track_at_location AS track, m.fields.canceled,
    min(description) FILTER (list_name = 'product_information') AS product_name,
    min(description) FILTER (list_name = 'type_of_traffic') AS traffic_type,
    min(location_name) FILTER (list_name = 'from_location') AS from_signature,
    min(location_name) FILTER (list_name = 'to_location') AS to_signature
FROM merged_announcements m LEFT JOIN merged_elements e ON e.fields = m.fields AND list_idx = 0
WHERE job = 'regular'
GROUP BY ALL
