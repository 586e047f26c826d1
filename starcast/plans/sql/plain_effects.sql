-- The unpenalised effects of train.
WITH fitted AS {{plain_model_rows}}
SELECT * EXCLUDE (lam) FROM {{fitted_levels}}
