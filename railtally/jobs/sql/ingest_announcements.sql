-- uses: merged_announcements, merged_elements
SELECT unnest(fields), count() - 1 AS n_child_rows
FROM (
    SELECT fields FROM merged_announcements WHERE job = 'regular'
    UNION ALL
    SELECT fields FROM merged_elements
)
GROUP BY fields
