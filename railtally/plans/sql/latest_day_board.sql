-- uses: operating_days, home_departures
SELECT * EXCLUDE (operating_day)
FROM home_departures
WHERE operating_day = (SELECT max(operating_day) FROM operating_days)
