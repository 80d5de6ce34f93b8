-- uses: station_stops
SELECT
    location_signature, train_type, count() AS n_stops,
    avg(planned_s) AS mean_planned_s, avg(actual_s) AS mean_actual_s, max(actual_s) AS max_actual_s,
    count() FILTER (actual_s > planned_s + 60) AS n_overruns
FROM station_stops
WHERE actual_s >= 0
GROUP BY ALL
