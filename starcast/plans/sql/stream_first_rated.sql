-- Each app's earliest crawled rated update.
SELECT * EXCLUDE (update_id, received_at, seen_at), update_id
FROM {{numeric_updates}}
WHERE isfinite(rating)
QUALIFY row_number() OVER (PARTITION BY app ORDER BY seen_at NULLS LAST, update_id) = 1
