-- The levels that no holdout row has.
WITH apps AS (
    SELECT *, [
        NOT bool_or(held) OVER (PARTITION BY category),
        NOT bool_or(held) OVER (PARTITION BY installs),
        NOT bool_or(held) OVER (PARTITION BY genres)
    ] AS gaps
    FROM {{split_catalog}}
),
levels AS (
    SELECT
        unnest(['category', 'installs', 'genres']) AS factor,
        unnest([category, installs::VARCHAR, genres]) AS level_text,
        unnest(gaps) AS gap,
        list_sum(gaps::INTEGER[]) AS causes
    FROM apps
)
SELECT factor, level_text, count(*) AS n, count(*) FILTER (causes = 1) AS n_only_cause
FROM levels
WHERE gap
GROUP BY factor, level_text
