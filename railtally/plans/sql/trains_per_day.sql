-- uses: home_passages
SELECT
    operating_day,
    count(DISTINCT train_ident) AS n_trains,
    count(DISTINCT train_ident) FILTER (is_eastbound) AS mot_ystad,
    count(DISTINCT train_ident) FILTER (is_westbound) AS mot_malmo
FROM home_passages
GROUP BY ALL
