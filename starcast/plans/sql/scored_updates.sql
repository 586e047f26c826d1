-- Each sound update with the prediction of the clean catalog's model.
WITH effects AS MATERIALIZED {{shrunk_effects}},
subjects AS {{numeric_updates}}
SELECT * FROM {{predicted_rows}}
