-- uses: fct_train_passages, agg_passages_daily, dim_trains, stg_train_stations
SELECT 'fct_train_passages' AS table_name, count() AS n_rows FROM fct_train_passages
UNION ALL SELECT 'agg_passages_daily', count() FROM agg_passages_daily
UNION ALL SELECT 'dim_trains', count() FROM dim_trains
UNION ALL SELECT 'stg_train_stations', count() FROM stg_train_stations
