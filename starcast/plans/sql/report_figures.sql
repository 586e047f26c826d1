-- The report's headline figures.
SELECT
    (SELECT count(*) FROM app_listings) AS raw_rows,
    (SELECT count(*) FROM {{duplicate_apps}}) AS duplicated_apps,
    (SELECT count(*) FROM {{catalog_clean}}) AS clean_rows,
    (SELECT count(DISTINCT [word]) FROM {{genre_word_rows}}) AS genre_words,
    (SELECT min(mu) FROM {{split_catalog}}) AS mu,
    min(lam) FILTER (step = 5) AS lam_category,
    min(lam) FILTER (step = 6) AS lam_installs,
    min(lam) FILTER (step = 7) AS lam_genres,
    min(rmse) FILTER (step = 1) AS naive_rmse,
    min(rmse) FILTER (step = 4) AS plain_rmse,
    min(rmse) FILTER (step = 7) AS final_rmse
FROM {{model_leaderboard}}
