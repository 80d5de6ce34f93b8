-- uses: stored_elements
WITH lists AS (
    SELECT
        list_name,
        parent_id IN (SELECT row_id FROM train_announcements) AS has_parent,
        count() AS n,
        bool_or(list_idx = 0) AS has_first
    FROM stored_elements
    GROUP BY list_name, parent_id
)
SELECT
    list_name,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
    CAST(coalesce(sum(n) FILTER (NOT has_parent), 0) AS BIGINT) AS n_orphans,
    (SELECT count() FROM train_announcements) - count() FILTER (has_parent) AS n_childless,
    count() FILTER (has_parent AND NOT has_first) AS n_without_first,
    count() FILTER (has_parent AND n > 1) AS n_with_several
FROM unnest(['from_location', 'to_location', 'product_information', 'type_of_traffic']) t (list_name)
LEFT JOIN lists USING (list_name)
GROUP BY list_name
