-- Each observed passage with the train's next one, if that belongs to the same run.
-- uses: typed_passages
SELECT
    *,
    lead(location_signature) OVER run AS next_signature,
    lead(activity_type) OVER run AS next_activity,
    lead(advertised_time) OVER run AS next_advertised,
    lead(actual_time) OVER run AS next_actual,
    lead(delay_minutes) OVER run AS next_delay
FROM typed_passages
WHERE actual_time IS NOT NULL AND canceled IS NOT TRUE AND activity_type IN ('Ankomst', 'Avgang')
WINDOW run AS (PARTITION BY train_ident ORDER BY advertised_time, activity_type, location_signature)
QUALIFY next_advertised <= advertised_time + INTERVAL 180 MINUTE
