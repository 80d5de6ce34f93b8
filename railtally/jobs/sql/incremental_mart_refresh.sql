-- uses: agg_passages_daily
SELECT
    *,
    operating_day IN (
        SELECT CAST(timezone('Europe/Stockholm', advertised_time_at_location) AS DATE)
        FROM announcement_log
        WHERE timezone('Europe/Stockholm', fetched_at) >= TIMESTAMP '2026-10-26'
    ) AS touched
FROM agg_passages_daily
