-- uses: home_passages
WITH bands (intervall, above) AS (
    VALUES ('I tid / före', -1e18), ('1–5 min', 0), ('6–10 min', 5), ('> 10 min', 10)
)
SELECT intervall, count() AS n
FROM home_passages ASOF JOIN bands ON delay_minutes > above
GROUP BY ALL
