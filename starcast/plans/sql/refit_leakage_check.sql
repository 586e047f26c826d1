-- The tuned and the published model, each judged on both sides of the split.
WITH scored AS (
    SELECT 'train' AS fitted_on, * FROM {{tuned_model_rows}}
    UNION ALL SELECT 'holdout', * FROM {{published_model_rows}}
),
pairings (fitted_on, held) AS (
    VALUES ('train', false), ('train', true), ('holdout', false), ('holdout', true)
)
SELECT
    fitted_on,
    if(held, 'holdout', 'train') AS judged_on,
    count(row_id) AS n,
    count(pred) AS n_scored,
    sqrt(avg(pow(rating - pred, 2))) AS rmse_scored,
    if(n = n_scored, rmse_scored, NULL) AS rmse
FROM pairings LEFT JOIN scored USING (fitted_on, held)
GROUP BY fitted_on, judged_on
