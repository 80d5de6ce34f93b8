-- uses: merged_elements
SELECT
    fields.advertised_train_ident, fields.location_signature, fields.activity_type,
    fields.advertised_time_at_location, * EXCLUDE (fields)
FROM merged_elements
