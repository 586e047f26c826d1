-- The listings whose review count is no number.
SELECT *
FROM app_listings
WHERE row_id IN (SELECT row_id FROM {{listing_defects}} WHERE reviews_not_numeric)
