-- The holdout apps with the published model's effects and prediction.
SELECT row_id, app, category, installs, genres, rating, b_category, b_installs, b_genres, pred
FROM {{published_model_rows}}
WHERE held
