-- Every announcement record of the usable responses, accepted or not.
-- uses: opened_responses
WITH listed AS (
    SELECT load_seq, fetched_at, json_extract(result, '$.TrainAnnouncement[*]') AS records
    FROM opened_responses
    WHERE feed = 'announcements' AND status = 'ok'
)
SELECT
    load_seq, record_seq, fetched_at,
    record ->> 'AdvertisedTrainIdent' AS advertised_train_ident,
    record ->> 'LocationSignature' AS location_signature,
    record ->> 'ActivityType' AS activity_type,
    TRY_CAST(record ->> 'AdvertisedTimeAtLocation' AS TIMESTAMPTZ) AS advertised_time_at_location,
    TRY_CAST(record ->> 'EstimatedTimeAtLocation' AS TIMESTAMPTZ) AS estimated_time_at_location,
    TRY_CAST(record ->> 'TimeAtLocation' AS TIMESTAMPTZ) AS time_at_location,
    record ->> 'TrackAtLocation' AS track_at_location,
    TRY_CAST(record ->> 'Canceled' AS BOOLEAN) AS canceled,
    TRY_CAST(record ->> 'Advertised' AS BOOLEAN) AS advertised,
    record ->> 'Operator' AS operator,
    record ->> 'TrainOwner' AS train_owner,
    record,
    advertised_train_ident IS NOT NULL AND location_signature IS NOT NULL
        AND activity_type IS NOT NULL AND advertised_time_at_location IS NOT NULL AS is_accepted
FROM (
    SELECT load_seq, fetched_at, unnest(range(len(records))) AS record_seq, unnest(records) AS record
    FROM listed
)
