-- The side of the split of each clean row.
SELECT row_id, app, category, installs, genres, rating, if(held, 'holdout', 'train') AS split_name
FROM {{split_catalog}}
