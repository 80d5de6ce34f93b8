-- uses: agg_passages_daily
SELECT * FROM agg_passages_daily
