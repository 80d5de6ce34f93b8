-- uses: stg_train_announcements as current_announcements
-- uses: check_not_null, check_accepted_values, check_station_coverage
WITH offenders (check_name, model, column_name, n_offending) AS (
    SELECT 'not_null', model, column_name, n_null
    FROM check_not_null
    WHERE (model, column_name) <> ('fct_train_passages', 'train_type')
    UNION ALL
    SELECT 'accepted_values', 'fct_train_passages', column_name, CAST(coalesce(sum(n_rows), 0) AS BIGINT)
    FROM unnest(['location_signature', 'activity_type', 'direction']) t (column_name)
    LEFT JOIN check_accepted_values USING (column_name)
    GROUP BY column_name
    UNION ALL
    SELECT 'station_coverage', 'fct_train_passages', 'signature', count() FROM check_station_coverage
)
SELECT *, n_offending = 0 AS passed FROM offenders
