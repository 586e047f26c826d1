-- The three penalty sweeps, each on what the earlier stages leave at their best penalty.
WITH apps AS MATERIALIZED (SELECT *, rating - mu AS left0 FROM {{split_catalog}}),
curve1 AS MATERIALIZED (
    WITH unexplained AS (SELECT held, category AS level, left0 AS residual FROM apps)
    SELECT * FROM {{swept_errors}}
),
after1 AS MATERIALIZED (
    SELECT *, left0 - sum(left0) FILTER (NOT held) OVER level / (
        count(*) FILTER (NOT held) OVER level + (SELECT lam FROM curve1 ORDER BY rmse, lam LIMIT 1)
    ) AS left1
    FROM apps
    WINDOW level AS (PARTITION BY category)
),
curve2 AS MATERIALIZED (
    WITH unexplained AS (SELECT held, installs AS level, left1 AS residual FROM after1)
    SELECT * FROM {{swept_errors}}
),
after2 AS (
    SELECT *, left1 - sum(left1) FILTER (NOT held) OVER level / (
        count(*) FILTER (NOT held) OVER level + (SELECT lam FROM curve2 ORDER BY rmse, lam LIMIT 1)
    ) AS left2
    FROM after1
    WINDOW level AS (PARTITION BY installs)
),
curve3 AS (
    WITH unexplained AS (SELECT held, genres AS level, left2 AS residual FROM after2)
    SELECT * FROM {{swept_errors}}
)
SELECT 1 AS stage, lam, 'category' AS factor, rmse FROM curve1
UNION ALL SELECT 2, lam, 'installs', rmse FROM curve2
UNION ALL SELECT 3, lam, 'genres', rmse FROM curve3
