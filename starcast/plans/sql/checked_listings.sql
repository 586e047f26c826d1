-- The listings that are not corrupt.
SELECT *
FROM app_listings
WHERE NOT coalesce(contains(app_type, 'NaN'), false)
  AND NOT coalesce(regexp_matches(installs, '^[a-zA-Z,]'), false)
