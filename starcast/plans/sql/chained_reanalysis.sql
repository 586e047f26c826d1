-- Each app's side of the split and its prediction, before and after the feed is appended.
WITH appended AS MATERIALIZED {{catalog_append}},
first_run AS MATERIALIZED {{published_model_rows}},
second_run AS MATERIALIZED (
    WITH app_listings AS (SELECT * EXCLUDE (update_id) FROM appended)
    SELECT * FROM {{published_model_rows}}
)
SELECT
    new.row_id, new.app, new.rating,
    CASE old.held WHEN true THEN 'holdout' WHEN false THEN 'train' END AS old_split_name,
    old.pred AS old_pred,
    if(new.held, 'holdout', 'train') AS split_name,
    new.pred
FROM second_run new LEFT JOIN first_run old ON old.row_id = new.row_id
