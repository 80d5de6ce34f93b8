-- uses: fct_train_passages
SELECT train_ident, location_signature, station_name, activity_type, actual_time, delay_minutes
FROM fct_train_passages
WHERE actual_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY train_ident
    ORDER BY actual_time DESC, advertised_time DESC, activity_type DESC, location_signature DESC
) = 1
