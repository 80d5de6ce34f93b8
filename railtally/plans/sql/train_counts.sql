-- uses: operating_days, home_passages
WITH patterns AS (
    SELECT unnest(list_distinct(['%', strftime(max(operating_day), '%Y-%m-%d')])) AS day_pattern
    FROM operating_days
)
SELECT
    day_pattern,
    count(DISTINCT train_ident) AS n_trains,
    count(DISTINCT train_ident) FILTER (is_eastbound) AS mot_ystad,
    count(DISTINCT train_ident) FILTER (is_westbound) AS mot_malmo
FROM patterns LEFT JOIN home_passages ON strftime(operating_day, '%Y-%m-%d') LIKE day_pattern
GROUP BY day_pattern
