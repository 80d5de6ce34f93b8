-- The passages without station names.
-- uses: timed_announcements, dim_trains
SELECT a.* EXCLUDE (operator, product_name), t.train_type, t.operator, t.product_name
FROM timed_announcements a LEFT JOIN dim_trains t USING (train_ident, operating_day)
