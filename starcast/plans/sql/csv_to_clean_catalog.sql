-- The clean catalog of the loaded files.
WITH app_listings AS MATERIALIZED {{csv_catalog_load}}
SELECT * FROM {{catalog_clean}}
