-- What follows from each current announcement alone.
-- uses: current_announcements
SELECT
    *,
    CAST(timezone('Europe/Stockholm', advertised_time) AS DATE) AS operating_day,
    MAP {
        'Y': 'Mot Ystad/Simrishamn', 'Si': 'Mot Ystad/Simrishamn',
        'Hb': 'Mot Malmö/Helsingborg', 'Kg': 'Mot Malmö/Helsingborg'
    }[to_signature] AS direction,
    coalesce(actual_time, estimated_time) AS effective_time,
    epoch_us(effective_time) // 60000000 - epoch_us(advertised_time) // 60000000 AS delay_minutes
FROM current_announcements
