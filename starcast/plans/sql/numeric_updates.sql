-- Each update that is not corrupt, once, with its counts as numbers.
WITH app_listings AS (SELECT DISTINCT * FROM listing_updates)
SELECT * FROM {{numeric_listings}}
