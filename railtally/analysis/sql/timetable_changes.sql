-- uses: timed_announcements
WITH plans AS (
    SELECT
        operating_day, train_ident,
        list_sort(list(DISTINCT [location_signature, activity_type])) AS calls,
        list_sort(list(DISTINCT [
            location_signature,
            activity_type,
            strftime(timezone('Europe/Stockholm', advertised_time), '%H:%M:%S.%f')
        ])) AS times
    FROM timed_announcements
    GROUP BY ALL
), last_week AS (
    SELECT * REPLACE (operating_day + 7 AS operating_day) FROM plans
)
SELECT
    operating_day, train_ident,
    CASE
        WHEN a.times IS NULL THEN 'added'
        WHEN b.times IS NULL THEN 'dropped'
        WHEN a.calls <> b.calls THEN 'rerouted'
        ELSE 'retimed'
    END AS change_kind,
    coalesce(len(a.times), 0) AS n_before,
    coalesce(len(b.times), 0) AS n_after
FROM last_week a FULL JOIN plans b USING (operating_day, train_ident)
WHERE a.times IS DISTINCT FROM b.times
    AND operating_day IN (SELECT operating_day FROM plans INTERSECT SELECT operating_day FROM last_week)
