-- Each response of either feed once, with its status and its first result.
WITH saved AS (
    SELECT 'announcements' AS feed, * FROM announcement_responses
    UNION ALL
    SELECT 'stations', * FROM station_responses
)
SELECT
    feed, load_seq, fetched_at, n_copies,
    json_extract(if(json_valid(body), body, NULL), '$.RESPONSE.RESULT[0]') AS result,
    CASE
        WHEN http_status >= 400 THEN 'http_error'
        WHEN json_valid(body) IS NOT TRUE THEN 'malformed'
        WHEN json_type(result) IS DISTINCT FROM 'OBJECT' THEN 'no_result'
        ELSE 'ok'
    END AS status
FROM (SELECT *, count() AS n_copies FROM saved GROUP BY ALL)
