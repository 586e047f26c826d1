-- The effects of the holdout at the best penalties.
WITH fitted AS {{published_model_rows}}
SELECT * FROM {{fitted_levels}}
