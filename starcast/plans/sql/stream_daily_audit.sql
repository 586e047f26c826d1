-- The feed's defect counts per crawl day.
WITH app_listings AS (SELECT DISTINCT * FROM listing_updates)
SELECT
    make_timestamp(epoch_us(seen_at))::DATE AS seen_day,
    count(*) AS n,
    count(*) FILTER (rating_missing) AS rating_missing,
    count(*) FILTER (reviews_not_numeric) AS reviews_not_numeric,
    count(*) FILTER (size_text) AS size_text,
    count(*) FILTER (type_nan) AS type_nan,
    count(*) FILTER (installs_text) AS installs_text
FROM {{listing_defects}}
GROUP BY seen_day
