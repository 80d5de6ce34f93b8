-- uses: operating_days, train_counts, departure_board, trains_per_day, mean_trains_per_day
-- uses: trains_per_day_by_direction, punctuality_per_day, punctuality_overall, delay_distribution
SELECT 'operating_days' AS report, count() AS n_rows FROM operating_days
UNION ALL SELECT 'train_counts', count() FROM train_counts WHERE day_pattern = '%'
UNION ALL SELECT 'departure_board', count() FROM departure_board
UNION ALL SELECT 'trains_per_day', count() FROM trains_per_day
UNION ALL SELECT 'mean_trains_per_day', count() FROM mean_trains_per_day
UNION ALL SELECT 'trains_per_day_by_direction', count() FROM trains_per_day_by_direction
UNION ALL SELECT 'punctuality_per_day', count() FROM punctuality_per_day
UNION ALL SELECT 'punctuality_overall', count() FROM punctuality_overall
UNION ALL SELECT 'delay_distribution', count() FROM delay_distribution
