-- uses: county_stations
SELECT * EXCLUDE (load_seq, record_seq)
FROM (SELECT * FROM train_stations UNION ALL BY NAME SELECT * FROM county_stations)
QUALIFY row_number() OVER (
    PARTITION BY location_signature ORDER BY load_seq DESC NULLS LAST, record_seq DESC
) = 1
