-- uses: fct_train_passages, dim_trains, agg_passages_daily
WITH filled (model, column_name, n_rows, n_filled) AS (
    SELECT 'fct_train_passages', 'train_ident', count(), count(train_ident) FROM fct_train_passages
    UNION ALL
    SELECT 'fct_train_passages', 'location_signature', count(), count(location_signature)
    FROM fct_train_passages
    UNION ALL
    SELECT 'fct_train_passages', 'advertised_time', count(), count(advertised_time)
    FROM fct_train_passages
    UNION ALL
    SELECT 'dim_trains', 'train_ident', count(), count(train_ident) FROM dim_trains
    UNION ALL
    SELECT 'dim_trains', 'train_type', count(), count(train_type) FROM dim_trains
    UNION ALL
    SELECT 'agg_passages_daily', 'operating_day', count(), count(operating_day)
    FROM agg_passages_daily
    UNION ALL
    SELECT 'fct_train_passages', 'train_type', count(), count(train_type) FROM fct_train_passages
)
SELECT model, column_name, n_rows, n_rows - n_filled AS n_null, n_rows = n_filled AS passed
FROM filled
