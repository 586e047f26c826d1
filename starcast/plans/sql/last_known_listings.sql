-- Each update with the last rated listing of its app from before it was seen.
WITH listings AS (
    SELECT * FROM {{catalog_clean}}
    UNION ALL BY NAME SELECT * FROM {{numeric_updates}} WHERE isfinite(rating)
)
SELECT
    asked.update_id, asked.app, make_timestamp(epoch_us(asked.seen_at)) AS seen_at, asked.rating,
    known.rating AS known_rating,
    known.category AS known_category,
    known.installs AS known_installs,
    known.genres AS known_genres,
    known.update_id AS known_update_id,
    make_timestamp(epoch_us(known.seen_at)) AS known_seen_at
FROM listing_updates AS asked
LEFT JOIN listings AS known
    ON known.app IS NOT DISTINCT FROM asked.app
    AND (
        known.row_id IS NOT NULL
        OR known.seen_at < asked.seen_at
        OR (known.seen_at IS NULL AND asked.seen_at IS NOT NULL)
    )
QUALIFY row_number() OVER (
    PARTITION BY asked.update_id
    ORDER BY known.seen_at DESC NULLS LAST, known.update_id DESC NULLS LAST
) = 1
