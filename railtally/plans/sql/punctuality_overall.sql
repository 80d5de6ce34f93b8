-- uses: home_passages
SELECT
    round(sum(delay_minutes) / nullif(count(delay_minutes), 0) * 10) / 10 + 0.0 AS snitt_forsening,
    round(count() FILTER (delay_minutes <= 5) / nullif(count(delay_minutes), 0) * 1000) / 1000
        AS andel_i_tid,
    max(delay_minutes) AS varsta_forsening
FROM home_passages
