-- The four stored child tables as one.
SELECT 'from_location' AS list_name, * FROM train_announcements__from_location
UNION ALL BY NAME
SELECT 'to_location' AS list_name, * FROM train_announcements__to_location
UNION ALL BY NAME
SELECT 'product_information' AS list_name, * FROM train_announcements__product_information
UNION ALL BY NAME
SELECT 'type_of_traffic' AS list_name, * FROM train_announcements__type_of_traffic
