-- uses: stg_train_stations
SELECT location_signature AS code, station_name AS name FROM stg_train_stations
