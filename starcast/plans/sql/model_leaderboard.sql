-- The holdout errors of the mean, the three unpenalised models and the three tuned ones.
WITH plain AS (
    SELECT
        unnest([1, 2, 3, 4]) AS step,
        unnest([NULL, 0, 0, 0]::DOUBLE[]) AS lam,
        sqrt(unnest([
            avg(pow(rating - mu, 2)),
            avg(pow(rating - mu - b_category, 2)),
            avg(pow(rating - mu - b_category - b_installs, 2)),
            avg(pow(rating - pred, 2))
        ])) AS rmse
    FROM {{plain_model_rows}}
    WHERE held
)
SELECT
    step,
    [
        'Just the average',
        'Category Effect Model',
        'Category + Installs Effects Model',
        'Category + Installs +genres Effects Model',
        'Regularized Category Effect Model',
        'Regularized Category + Installs Effect Model',
        'Regularized Category + Installs + Genres Effect Model'
    ][step] AS method,
    lam,
    rmse
FROM (SELECT * FROM plain UNION ALL SELECT stage + 4, lam, rmse FROM {{best_penalties}})
