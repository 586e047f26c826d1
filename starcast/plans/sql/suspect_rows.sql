-- Each listing once per defect pattern that it matches.
WITH defects AS {{listing_defects}},
hits AS (
    SELECT 'rating_nan' AS rule_name, row_id FROM defects WHERE isnan(rating)
    UNION ALL SELECT 'type_nan', row_id FROM defects WHERE type_nan
    UNION ALL SELECT 'installs_text', row_id FROM defects WHERE installs_text
)
SELECT * FROM hits JOIN app_listings USING (row_id)
