-- Each app's first rated row.
SELECT *
FROM {{numeric_listings}}
WHERE isfinite(rating)
QUALIFY row_id = min(row_id) OVER (PARTITION BY app)
