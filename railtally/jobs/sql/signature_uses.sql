-- uses: current_announcements
SELECT signature, count() AS n_passages
FROM (
    SELECT unnest(list_distinct([location_signature, from_signature, to_signature])) AS signature
    FROM current_announcements
)
GROUP BY signature
