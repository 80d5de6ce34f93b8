-- uses: train_legs
SELECT
    dep_signature, arr_signature,
    count() AS n_legs,
    avg(arr_delay - dep_delay) AS mean_gain,
    CAST(sum(greatest(arr_delay - dep_delay, 0)) AS BIGINT) AS minutes_lost,
    CAST(sum(greatest(dep_delay - arr_delay, 0)) AS BIGINT) AS minutes_recovered,
    list(run_seconds ORDER BY run_seconds)[(count() + 1) // 2] AS median_run_seconds
FROM train_legs
GROUP BY dep_signature, arr_signature
