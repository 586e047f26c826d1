-- The rows of each category that survive each cleaning step.
SELECT
    category,
    count(*) AS n_raw,
    count(*) FILTER (row_id IN (SELECT row_id FROM {{checked_listings}})) AS n_checked,
    count(*) FILTER (row_id IN (SELECT row_id FROM {{rated_listings}})) AS n_rated,
    count(*) FILTER (row_id IN (SELECT row_id FROM {{catalog_clean}})) AS n_clean
FROM app_listings
GROUP BY category
