-- Both sides of the split at every level.
SELECT
    factor,
    level_text,
    count(*) FILTER (NOT held) AS n_train,
    count(*) FILTER (held) AS n_holdout,
    n_holdout / count(*) AS holdout_share,
    avg(rating) FILTER (NOT held) AS train_mean,
    avg(rating) FILTER (held) AS holdout_mean
FROM (
    SELECT
        held,
        rating,
        unnest(['category', 'installs', 'genres']) AS factor,
        unnest([category, installs::VARCHAR, genres]) AS level_text
    FROM {{split_catalog}}
)
GROUP BY factor, level_text
