-- The effects of the clean catalog at penalties of 10.
WITH fitted AS {{shrunk_model_rows}}
SELECT * EXCLUDE (lam) FROM {{fitted_levels}}
