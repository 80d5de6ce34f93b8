WITH parents AS (
    SELECT *
    FROM announcement_log
    QUALIFY row_number() OVER (
        PARTITION BY advertised_train_ident, location_signature, activity_type, advertised_time_at_location
        ORDER BY load_seq DESC, record_seq DESC
    ) = 1
), lists AS (
    SELECT
        *,
        unnest(['from_location', 'to_location', 'product_information', 'type_of_traffic']) AS list_name,
        unnest([from_location, to_location, NULL, NULL]) AS places,
        unnest([NULL, NULL, product_information, type_of_traffic]) AS texts
    FROM parents
)
SELECT
    sha256(CAST(to_json([
        advertised_train_ident, location_signature, activity_type,
        CAST(epoch_us(advertised_time_at_location) AS TEXT)
    ]) AS TEXT))[:32] AS parent_id,
    advertised_train_ident, location_signature, activity_type, advertised_time_at_location,
    list_name, list_idx, place.location_name, place.priority, place.order_no, item.description
FROM (
    SELECT
        *,
        unnest(range(coalesce(len(places), len(texts)))) AS list_idx,
        unnest(places) AS place,
        unnest(texts) AS item
    FROM lists
)
