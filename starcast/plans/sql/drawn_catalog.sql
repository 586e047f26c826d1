-- The clean catalog with each row's stratum, its draw, and its levels that only drawn rows have.
WITH apps AS MATERIALIZED {{catalog_clean}},
cuts AS (
    SELECT DISTINCT cut
    FROM (SELECT unnest(quantile_cont(rating, [0.25, 0.5, 0.75])) AS cut FROM apps)
    WHERE cut > (SELECT min(rating) FROM apps)
),
layered AS (
    SELECT *, (1 + (SELECT count(*) FROM cuts WHERE cut < rating))::INTEGER AS stratum FROM apps
),
draws AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY stratum) AS stratum_rows,
        row_number() OVER (PARTITION BY stratum ORDER BY md5('1:' || row_id), row_id)
            <= (stratum_rows + 9) // 10 AS drawn
    FROM layered
)
SELECT
    *,
    bool_and(drawn) OVER (PARTITION BY category) AS new_category,
    bool_and(drawn) OVER (PARTITION BY installs) AS new_installs,
    bool_and(drawn) OVER (PARTITION BY genres) AS new_genres
FROM draws
