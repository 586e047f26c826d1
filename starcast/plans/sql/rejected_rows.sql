-- The listings that cleaning drops.
SELECT
    listing.*,
    CASE
        WHEN contains(listing.app_type, 'NaN') THEN 'type_nan'
        WHEN regexp_matches(listing.installs, '^[a-zA-Z,]') THEN 'installs_text'
        WHEN isfinite(listing.rating) THEN 'duplicate'
        ELSE 'unrated'
    END AS reason,
    kept.row_id AS kept_row_id
FROM app_listings AS listing
LEFT JOIN {{catalog_clean}} AS kept ON listing.app IS NOT DISTINCT FROM kept.app
WHERE listing.row_id IS DISTINCT FROM kept.row_id
