-- A fresh fit on the merged catalog, at penalties of 10.
WITH model_input AS (
    SELECT *, avg(rating) OVER () AS mu, true AS fits, [10, 10, 10] AS penalties
    FROM {{clean_catalog_merge}}
),
fitted AS {{fitted_rows}}
SELECT * EXCLUDE (lam) FROM {{fitted_levels}}
