-- The passages that the dashboard shows.
-- uses: fct_train_passages
SELECT
    *,
    direction = 'Mot Ystad/Simrishamn' AS is_eastbound,
    direction = 'Mot Malmö/Helsingborg' AS is_westbound
FROM fct_train_passages
WHERE station_name = 'Skurup'
