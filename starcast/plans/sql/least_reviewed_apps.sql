-- The ten train apps with the fewest reviews.
SELECT
    (row_number() OVER (ORDER BY reviews NULLS LAST, row_id))::INTEGER AS place,
    row_id, app, category, rating, reviews, installs, app_type, genres
FROM {{split_catalog}}
WHERE NOT held
QUALIFY place <= 10
