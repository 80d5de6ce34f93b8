-- uses: timed_announcements
SELECT
    *,
    coalesce(
        if(contains(lower(product_name), 'pågatåg'), 'Pågatåg', NULL),
        if(contains(lower(product_name), 'öresund'), 'Öresundståg', NULL),
        if(contains(lower(traffic_type), 'gods'), 'Godståg', NULL),
        if(contains(lower(operator), 'cargo'), 'Godståg', NULL),
        product_name,
        'Övrigt'
    ) AS train_type
FROM (
    SELECT
        train_ident, operating_day,
        min(operator) AS operator, min(train_owner) AS train_owner,
        min(product_name) AS product_name, min(traffic_type) AS traffic_type
    FROM timed_announcements
    WHERE coalesce(product_name, operator) IS NOT NULL
    GROUP BY ALL
)
