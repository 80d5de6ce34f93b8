-- uses: train_legs
WITH RECURSIVE visits (operating_day, station, instant) AS (
    SELECT DISTINCT operating_day, 'Srp', timezone('Europe/Stockholm', operating_day + TIME '06:00')
    FROM train_legs
    UNION
    SELECT operating_day, arr_signature, arr_actual
    FROM visits JOIN train_legs USING (operating_day)
    WHERE dep_signature = station AND dep_actual >= instant AND arr_actual > dep_actual
        AND train_type IS DISTINCT FROM 'Godståg'
)
SELECT operating_day, station AS location_signature, min(instant) AS earliest_arrival
FROM visits
WHERE station <> 'Srp'
GROUP BY ALL
