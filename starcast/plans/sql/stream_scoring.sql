-- The prediction for each sound update.
SELECT update_id, app, category, installs, genres, pred FROM {{scored_updates}}
