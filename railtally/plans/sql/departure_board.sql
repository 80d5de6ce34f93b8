-- uses: home_departures
SELECT * EXCLUDE (operating_day) FROM home_departures
