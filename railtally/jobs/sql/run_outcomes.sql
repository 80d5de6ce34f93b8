-- uses: resolve_load_windows, opened_responses
WITH answered AS (
    SELECT load_seq, list(feed) AS got FROM opened_responses WHERE status = 'ok' GROUP BY load_seq
)
SELECT
    load_seq, started_at, window_start, window_end,
    if(feeds = 'all', ['announcements', 'stations'], [coalesce(feeds, 'announcements')]) AS wanted,
    CASE WHEN status <> 'ok' THEN 'rejected' WHEN list_has_all(got, wanted) THEN 'loaded' ELSE 'failed' END
        AS outcome
FROM load_runs JOIN resolve_load_windows USING (load_seq) LEFT JOIN answered USING (load_seq)
