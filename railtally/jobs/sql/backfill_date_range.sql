-- uses: merged_announcements
SELECT
    unnest(fields),
    CASE WHEN record IS NULL THEN 'kept' WHEN was_stored THEN 'replaced' ELSE 'inserted' END AS outcome
FROM merged_announcements
WHERE job = 'backfill'
