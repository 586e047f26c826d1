-- Each listing that is its app's first or differs from the one before, and how long it held.
WITH listings AS (
    SELECT * FROM {{catalog_clean}}
    UNION ALL BY NAME SELECT * FROM {{numeric_updates}} WHERE isfinite(rating)
),
openers AS (
    SELECT *, row_number() OVER in_order AS place
    FROM listings
    WINDOW in_order AS (PARTITION BY app ORDER BY row_id NULLS LAST, seen_at NULLS FIRST, update_id)
    QUALIFY lag((rating, category, installs, genres)) OVER in_order
        IS DISTINCT FROM (rating, category, installs, genres)
)
SELECT
    app, row_number() OVER in_order AS version_no, rating, category, installs, genres, update_id,
    make_timestamp(epoch_us(seen_at)) AS valid_from,
    lead(make_timestamp(epoch_us(seen_at))) OVER in_order AS valid_to,
    lead(place) OVER in_order IS NULL AS is_current
FROM openers
WINDOW in_order AS (PARTITION BY app ORDER BY place)
