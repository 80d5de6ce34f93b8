-- uses: fct_train_passages
SELECT
    location_signature, station_name,
    CAST(row_number() OVER (
        PARTITION BY location_signature ORDER BY worst DESC, operating_day, train_ident
    ) AS INTEGER) AS place,
    train_ident, operating_day, train_type, worst AS delay_minutes
FROM (
    SELECT
        location_signature, station_name, train_ident, operating_day, train_type,
        max(delay_minutes) AS worst
    FROM fct_train_passages
    GROUP BY ALL
)
WHERE worst > 5
QUALIFY place <= 10
