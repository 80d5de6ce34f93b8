-- uses: ranked_versions
WITH tracks AS (
    SELECT location_signature, arg_max(track, age) AS planned_track, arg_min(track, age) AS final_track
    FROM ranked_versions
    WHERE track IS NOT NULL
    GROUP BY train_ident, location_signature, activity_type, advertised_time
)
SELECT
    location_signature, planned_track, final_track,
    count() AS n_changed,
    (
        SELECT count() FROM tracks p
        WHERE p.location_signature = t.location_signature AND p.planned_track = t.planned_track
    ) AS n_planned
FROM tracks t
WHERE planned_track <> final_track
GROUP BY location_signature, planned_track, final_track
