-- What each term of the unpenalised model leaves of a train rating.
SELECT
    row_id,
    app,
    rating,
    rating - mu AS after_mean,
    after_mean - b_category AS after_category,
    after_category - b_installs AS after_installs,
    after_installs - b_genres AS after_genres
FROM {{plain_model_rows}}
WHERE NOT held
