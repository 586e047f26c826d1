-- The split catalog, scored by the model of train at the best penalties.
WITH model_input AS (
    SELECT
        *,
        NOT held AS fits,
        (SELECT list(lam ORDER BY stage) FROM {{best_penalties}}) AS penalties
    FROM {{split_catalog}}
)
SELECT * FROM {{fitted_rows}}
