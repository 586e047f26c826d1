-- The effects table of the enclosing statement's `fitted` rows.
SELECT
    factor,
    level_text,
    count(*) AS n,
    min(mu) AS mu,
    min(lam)::DOUBLE AS lam,
    min(effect) AS effect
FROM (
    SELECT
        mu,
        unnest(['category', 'installs', 'genres']) AS factor,
        unnest([category, installs::VARCHAR, genres]) AS level_text,
        unnest(penalties) AS lam,
        unnest([b_category, b_installs, b_genres]) AS effect
    FROM fitted
    WHERE fits
)
GROUP BY factor, level_text
