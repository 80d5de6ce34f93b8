-- The trains standing at an arrival are those that have come by then less those that have gone.
-- uses: station_stops
WITH counted AS (
    SELECT
        *,
        count() OVER (PARTITION BY location_signature ORDER BY arrived_at) AS n_come,
        count() OVER (PARTITION BY location_signature ORDER BY departed_at) AS n_gone
    FROM station_stops
    WHERE departed_at > arrived_at
), arrivals AS (
    SELECT a.location_signature, a.arrived_at, a.n_come - coalesce(d.n_gone, 0) AS standing
    FROM counted a
    ASOF LEFT JOIN counted d
        ON a.location_signature = d.location_signature AND a.arrived_at >= d.departed_at
)
SELECT
    location_signature, CAST(timezone('Europe/Stockholm', arrived_at) AS DATE) AS local_day,
    count() AS n_stops, max(standing) AS peak_trains,
    first(arrived_at ORDER BY standing DESC, arrived_at) AS peak_at
FROM arrivals
GROUP BY ALL
