-- The accepted records at the watched stations, with how many days before their poll they lie.
-- uses: feed_records
SELECT
    * EXCLUDE (is_accepted),
    CAST(timezone('Europe/Stockholm', advertised_time_at_location) AS DATE) AS operating_day,
    CAST(timezone('Europe/Stockholm', fetched_at) AS DATE) - operating_day AS days_old
FROM feed_records
WHERE is_accepted AND location_signature IN ('Sea', 'Srp', 'Lmm')
