-- uses: trains_per_day
SELECT
    operating_day,
    unnest(['Mot Ystad/Simrishamn', 'Mot Malmö/Helsingborg']) AS riktning,
    unnest([mot_ystad, mot_malmo]) AS n_trains
FROM trains_per_day
