-- A histogram of the unpenalised category effects.
WITH samples AS (
    SELECT 'category' AS factor, avg(rating - mu) AS x, 10 AS bins
    FROM {{split_catalog}}
    WHERE NOT held
    GROUP BY category
)
SELECT bin_no, bin_center, n FROM {{binned_values}}
