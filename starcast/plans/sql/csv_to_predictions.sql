-- The published model's predictions for the loaded files.
WITH app_listings AS MATERIALIZED {{csv_catalog_load}}
SELECT
    row_id, app, category, installs, genres, rating,
    if(held, 'holdout', 'train') AS split_name,
    pred
FROM {{published_model_rows}}
