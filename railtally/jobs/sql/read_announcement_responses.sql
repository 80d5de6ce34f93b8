-- uses: feed_records
SELECT
    * EXCLUDE (record, is_accepted),
    record ->> '$.FromLocation[0].LocationName' AS from_signature,
    record ->> '$.ToLocation[0].LocationName' AS to_signature,
    record ->> '$.ProductInformation[0].Description' AS product_name,
    record ->> '$.TypeOfTraffic[0].Description' AS traffic_type
FROM feed_records
WHERE is_accepted
