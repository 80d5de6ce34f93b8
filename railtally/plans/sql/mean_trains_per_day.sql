-- uses: trains_per_day
SELECT round(sum(n_trains) / count()) AS snitt FROM trains_per_day
