-- Every listing, and whether any list names it.
SELECT *, row_id IN (SELECT row_id FROM row_picks) AS picked FROM app_listings
