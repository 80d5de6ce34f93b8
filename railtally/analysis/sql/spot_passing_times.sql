-- uses: train_legs
SELECT
    train_ident, dep_advertised, arr_signature AS towards, train_type,
    to_timestamp(planned) AS planned_at, to_timestamp(passed) AS passed_at,
    passed - planned AS delay_seconds
FROM (
    SELECT
        *,
        (epoch_us(dep_advertised) // 1000000 + epoch_us(arr_advertised) // 1000000) // 2 AS planned,
        (epoch_us(dep_actual) // 1000000 + epoch_us(arr_actual) // 1000000) // 2 AS passed
    FROM train_legs
)
WHERE list_sort([dep_signature, arr_signature]) = ['Lmm', 'Srp'] AND run_seconds > 0
