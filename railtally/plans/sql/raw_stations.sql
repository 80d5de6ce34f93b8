SELECT * FROM train_stations
