-- The scored apps of each category.
SELECT
    category,
    count(*) AS n,
    avg(rating) AS avg_ratings,
    avg(pred) AS pred_ratings,
    row_number() OVER (ORDER BY count(*) DESC, category NULLS LAST) AS place
FROM {{catalog_score}}
WHERE pred IS NOT NULL
GROUP BY category
