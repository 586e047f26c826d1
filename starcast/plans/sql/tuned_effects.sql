-- The effects of train at the best penalties.
WITH fitted AS {{tuned_model_rows}}
SELECT * FROM {{fitted_levels}}
