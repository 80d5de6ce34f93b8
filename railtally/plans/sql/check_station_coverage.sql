-- uses: current_announcements, station_names
SELECT unnest(list_distinct([location_signature, from_signature, to_signature])) AS signature
FROM current_announcements
EXCEPT
SELECT code FROM station_names
