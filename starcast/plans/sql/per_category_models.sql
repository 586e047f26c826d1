-- A model of its own for each category, against the tuned model.
WITH means AS (
    SELECT
        category, installs, genres, rating, held, pred AS shared,
        avg(rating) FILTER (NOT held) OVER (PARTITION BY category) AS own0
    FROM {{tuned_model_rows}}
),
tiers AS (
    SELECT *, own0 + coalesce(sum(rating - own0) FILTER (NOT held) OVER level, 0)
        / (count(*) FILTER (NOT held) OVER level + 10) AS own1
    FROM means
    WINDOW level AS (PARTITION BY category, installs)
),
complete AS (
    SELECT *, own1 + coalesce(sum(rating - own1) FILTER (NOT held) OVER level, 0)
        / (count(*) FILTER (NOT held) OVER level + 10) AS own
    FROM tiers
    WINDOW level AS (PARTITION BY category, genres)
)
SELECT
    category,
    count(*) FILTER (NOT held) AS n_train,
    count(*) FILTER (held) AS n_holdout,
    min(own0) AS mu,
    sqrt(avg(pow(rating - own, 2)) FILTER (held)) AS own_rmse,
    sqrt(avg(pow(rating - shared, 2)) FILTER (held)) AS shared_rmse
FROM complete
GROUP BY category
