-- The split catalog, scored by the unpenalised model of train.
WITH model_input AS (SELECT *, NOT held AS fits, [0, 0, 0] AS penalties FROM {{split_catalog}})
SELECT * FROM {{fitted_rows}}
