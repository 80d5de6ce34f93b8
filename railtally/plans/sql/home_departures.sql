-- uses: home_passages
SELECT
    operating_day, advertised_time, train_ident, direction,
    to_name AS slutstation, track AS spar, delay_minutes, canceled
FROM home_passages
WHERE activity_type = 'Avgang'
