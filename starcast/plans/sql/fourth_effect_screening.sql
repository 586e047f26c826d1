-- The holdout error with each spare attribute added to the tuned model.
WITH candidates (place, factor) AS (
    VALUES
        (1, 'app_type'), (2, 'content_rating'), (3, 'android_ver'),
        (4, 'price'), (5, 'app_size'), (6, 'review_digits')
),
levels AS (
    SELECT
        held,
        rating - pred AS residual,
        unnest(range(1, 7)) AS place,
        unnest([
            app_type, content_rating, android_ver, price, app_size,
            if(reviews >= 0, length(reviews::VARCHAR)::VARCHAR, NULL)
        ]) AS level_text
    FROM {{tuned_model_rows}}
),
extended AS (
    SELECT *, coalesce(sum(residual) FILTER (NOT held) OVER level, 0)
        / (count(*) FILTER (NOT held) OVER level + 10) AS effect
    FROM levels
    WINDOW level AS (PARTITION BY place, level_text)
)
SELECT
    factor,
    count(DISTINCT [level_text]) FILTER (NOT held) AS n_levels,
    sqrt(avg(pow(residual - effect, 2)) FILTER (held)) AS rmse
FROM candidates LEFT JOIN extended USING (place)
GROUP BY factor
