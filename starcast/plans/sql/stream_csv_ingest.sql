-- The corrupt, unrated and rated rows of each file.
WITH app_listings AS MATERIALIZED {{csv_catalog_load}}
SELECT
    file_name,
    count(*) AS n_rows,
    count(*) - count(checked.row_id) AS n_corrupt,
    count(checked.row_id) - count(rated.row_id) AS n_unrated,
    count(rated.row_id) AS n_rated
FROM {{csv_records}}
LEFT JOIN {{checked_listings}} AS checked USING (row_id)
LEFT JOIN {{rated_listings}} AS rated USING (row_id)
GROUP BY file_name
