-- uses: staged_after_load as current_announcements, ingest_stations as raw_stations
-- uses: agg_passages_daily
SELECT * FROM agg_passages_daily
