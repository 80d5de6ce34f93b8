-- uses: opened_responses, feed_records
SELECT
    load_seq, status, n_copies,
    count(record_seq) AS n_records,
    count() FILTER (NOT is_accepted) AS n_rejected,
    count(DISTINCT (
        advertised_train_ident, location_signature, activity_type, advertised_time_at_location
    )) FILTER (is_accepted) AS n_keys
FROM opened_responses LEFT JOIN feed_records USING (load_seq)
WHERE feed = 'announcements'
GROUP BY ALL
