-- uses: timed_announcements
WITH stated AS (
    SELECT
        train_ident, operating_day,
        unnest(['operator', 'train_owner', 'product_name', 'traffic_type']) AS attribute,
        unnest([operator, train_owner, product_name, traffic_type]) AS value
    FROM timed_announcements
    WHERE coalesce(product_name, operator) IS NOT NULL
)
SELECT
    train_ident, operating_day, attribute,
    count() AS n_values,
    min(value) AS chosen_value,
    first(value ORDER BY n DESC, value) AS commonest_value
FROM (SELECT *, count() AS n FROM stated WHERE value IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING count() > 1
