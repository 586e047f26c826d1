-- The listings that are not corrupt and have a rating.
SELECT * FROM {{checked_listings}} WHERE isfinite(rating)
