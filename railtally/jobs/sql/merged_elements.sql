-- The child rows after the regular load, each with its parent's fields.
-- uses: merged_announcements, stored_elements
WITH lists AS (
    SELECT
        fields,
        unnest(['from_location', 'to_location', 'product_information', 'type_of_traffic']) AS list_name,
        unnest([
            json_extract(record, '$.FromLocation[*]'), json_extract(record, '$.ToLocation[*]'),
            json_extract(record, '$.ProductInformation[*]'), json_extract(record, '$.TypeOfTraffic[*]')
        ]) AS items
    FROM merged_announcements
    WHERE job = 'regular'
)
SELECT
    fields, list_name, list_idx,
    item ->> 'LocationName' AS location_name,
    TRY_CAST(item ->> 'Priority' AS BIGINT) AS priority,
    TRY_CAST(item ->> 'Order' AS BIGINT) AS order_no,
    item ->> 'Description' AS description
FROM (SELECT fields, list_name, unnest(range(len(items))) AS list_idx, unnest(items) AS item FROM lists)
UNION ALL
SELECT fields, list_name, list_idx, location_name, priority, order_no, description
FROM merged_announcements JOIN stored_elements ON parent_id = row_id
WHERE job = 'regular'
