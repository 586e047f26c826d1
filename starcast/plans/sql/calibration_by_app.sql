-- Predicted against actual holdout ratings, per app.
SELECT app, pred AS p, rating AS r, rating - pred AS diff FROM {{holdout_scores}}
