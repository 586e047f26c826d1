-- Log-scale histograms of the train rows per category and per genres value.
WITH train AS (SELECT * FROM {{split_catalog}} WHERE NOT held),
samples AS (
    SELECT 'category' AS factor, log10(count(*)) AS x, 30 AS bins FROM train GROUP BY category
    UNION ALL SELECT 'genres', log10(count(*)), 30 FROM train GROUP BY genres
)
SELECT * FROM {{binned_values}}
