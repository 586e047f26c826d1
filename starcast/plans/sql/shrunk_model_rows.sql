-- The clean catalog, scored by its own model at penalties of 10.
WITH model_input AS (
    SELECT *, avg(rating) OVER () AS mu, true AS fits, [10, 10, 10] AS penalties
    FROM {{catalog_clean}}
)
SELECT * FROM {{fitted_rows}}
