-- The clean catalog, and the first rated update of each app that it lacks.
SELECT * EXCLUDE (row_id, update_id, received_at, seen_at), row_id, update_id
FROM (
    SELECT * FROM {{catalog_clean}}
    UNION ALL BY NAME SELECT * FROM {{numeric_updates}} WHERE isfinite(rating)
)
QUALIFY row_number() OVER (PARTITION BY app ORDER BY row_id NULLS LAST, received_at, update_id) = 1
