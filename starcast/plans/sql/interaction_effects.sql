-- The shrunk residual of each combination of the three factors.
SELECT category, installs, genres, count(*) AS n, sum(rating - pred) / (count(*) + 10) AS effect
FROM {{shrunk_model_rows}}
GROUP BY category, installs, genres
