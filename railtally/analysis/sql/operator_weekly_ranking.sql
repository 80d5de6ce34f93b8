-- uses: typed_passages
WITH weekly AS (
    SELECT
        CAST(date_trunc('week', operating_day) AS DATE) AS week_start, operator,
        count() AS n_measured,
        count() FILTER (delay_minutes <= 5) / count() AS on_time_share
    FROM typed_passages
    WHERE operator IS NOT NULL AND delay_minutes IS NOT NULL
    GROUP BY ALL
)
SELECT
    w.*,
    CAST(rank() OVER (PARTITION BY w.week_start ORDER BY w.on_time_share DESC) AS INTEGER) AS place,
    p.on_time_share AS previous_share
FROM weekly w LEFT JOIN weekly p ON p.operator = w.operator AND p.week_start = w.week_start - 7
