-- Every clean app with the published model's effects and prediction.
SELECT * EXCLUDE (held, mu, fits, penalties) FROM {{published_model_rows}}
