-- The holdout apps and categories that each model predicts to within a given error.
WITH apps AS MATERIALIZED (
    SELECT 'tuned' AS model, category, rating - pred AS miss FROM {{tuned_model_rows}} WHERE held
    UNION ALL SELECT 'published', category, rating - pred FROM {{published_model_rows}} WHERE held
),
misses AS (
    SELECT model, 'app' AS unit, miss FROM apps
    UNION ALL SELECT model, 'category', avg(miss) FROM apps GROUP BY model, category
)
SELECT
    model,
    unit,
    max_error,
    count(*) AS n,
    count(*) FILTER (abs(miss) <= max_error) AS n_within,
    n_within / n AS share
FROM (SELECT *, unnest([0.1, 0.2, 0.4, 1.0]::DOUBLE[]) AS max_error FROM misses)
GROUP BY model, unit, max_error
