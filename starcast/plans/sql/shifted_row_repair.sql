-- The shifted rows moved back, and what cleaning the repaired catalog does with each.
WITH mended AS (
    SELECT
        row_id, app,
        NULL::VARCHAR AS category,
        CASE WHEN regexp_full_match(raw.category, '[0-9]+(\.[0-9]+)?')
            THEN raw.category::DOUBLE END AS rating,
        CASE WHEN raw.rating BETWEEN 0 AND 1e15 AND raw.rating = floor(raw.rating)
            THEN raw.rating::BIGINT::VARCHAR END AS reviews,
        raw.reviews AS app_size, raw.app_size AS installs, raw.installs AS app_type,
        raw.app_type AS price, raw.price AS content_rating, raw.content_rating AS genres,
        raw.genres AS last_updated, raw.last_updated AS current_ver, raw.current_ver AS android_ver
    FROM app_listings raw
    WHERE raw.installs IN ('Free', 'Paid') AND raw.android_ver IS NULL
),
repaired AS (
    SELECT * FROM mended
    UNION ALL BY NAME SELECT * FROM app_listings ANTI JOIN mended USING (row_id)
),
kept_before AS {{catalog_clean}},
kept_after AS (WITH app_listings AS (SELECT * FROM repaired) SELECT row_id FROM {{catalog_clean}})
SELECT *, CASE
    WHEN row_id NOT IN (SELECT row_id FROM kept_after) THEN 'dropped'
    WHEN EXISTS (SELECT 1 FROM kept_before old WHERE old.app IS NOT DISTINCT FROM mended.app)
        THEN 'replaces'
    ELSE 'regained'
END AS outcome
FROM mended
