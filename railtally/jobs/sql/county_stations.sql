-- The station records that the loader keeps.
-- uses: station_records
SELECT * EXCLUDE (counties) FROM station_records WHERE list_contains(coalesce(counties, [12]), 12)
