-- The first twenty scored apps in category order.
SELECT
    (row_number() OVER (ORDER BY category NULLS LAST, row_id))::INTEGER AS place,
    app, rating, category, app_type, genres, pred
FROM {{catalog_score}}
WHERE pred IS NOT NULL
QUALIFY place <= 20
