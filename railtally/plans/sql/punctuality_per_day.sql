-- uses: home_passages
SELECT
    operating_day,
    count(delay_minutes) AS n_matta,
    round(sum(delay_minutes) / nullif(n_matta, 0) * 10) / 10 + 0.0 AS snitt_forsening,
    round(count() FILTER (delay_minutes <= 5) / nullif(n_matta, 0) * 1000) / 1000 AS andel_i_tid
FROM home_passages
GROUP BY operating_day
