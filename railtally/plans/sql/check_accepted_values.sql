-- A direction is one of its two labels or null, so only the other two checks can find anything.
SELECT 'location_signature' AS column_name, location_signature AS bad_value, count() AS n_rows
FROM train_announcements
WHERE location_signature NOT IN ('Sea', 'Srp', 'Lmm')
GROUP BY location_signature
UNION ALL
SELECT 'activity_type', activity_type, count()
FROM train_announcements
WHERE activity_type NOT IN ('Avgang', 'Ankomst')
GROUP BY activity_type
