-- Each app's most recently crawled rated update, or else its clean row.
SELECT * EXCLUDE (row_id, update_id, received_at, seen_at), update_id
FROM (
    SELECT * FROM {{catalog_clean}}
    UNION ALL BY NAME SELECT * FROM {{numeric_updates}} WHERE isfinite(rating)
)
QUALIFY row_number() OVER (
    PARTITION BY app ORDER BY row_id NULLS FIRST, seen_at DESC NULLS LAST, update_id DESC
) = 1
