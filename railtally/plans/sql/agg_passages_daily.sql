-- Adding 0.0 turns a rounded -0.0 into 0.0.
-- uses: fct_train_passages
SELECT
    operating_day, location_signature, station_name, direction, train_type,
    count(DISTINCT train_ident) AS n_trains,
    count() AS n_passages,
    count(DISTINCT train_ident) FILTER (canceled) AS n_cancelled,
    round(sum(delay_minutes) / nullif(count(delay_minutes), 0) * 10) / 10 + 0.0 AS avg_delay_min,
    round(count() FILTER (delay_minutes <= 5) / nullif(count(delay_minutes), 0) * 1000) / 1000
        AS pct_on_time
FROM fct_train_passages
GROUP BY ALL
