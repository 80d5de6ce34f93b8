-- uses: timed_announcements
WITH timed AS (SELECT *, epoch_us(advertised_time) AS micros FROM timed_announcements)
SELECT
    p.train_ident, p.location_signature, p.activity_type, p.advertised_time,
    d.to_signature AS filled_to_signature, d.direction AS filled_direction
FROM (SELECT * FROM timed WHERE to_signature IS NULL) p
LEFT JOIN (SELECT * FROM timed WHERE to_signature IS NOT NULL) d
    ON d.train_ident = p.train_ident AND abs(d.micros - p.micros) <= 180 * 6e7
QUALIFY row_number() OVER (
    PARTITION BY p.train_ident, p.location_signature, p.activity_type, p.micros
    ORDER BY abs(d.micros - p.micros), d.micros, d.to_signature
) = 1
