-- The clean catalog with a flag for the holdout, and the mean train rating.
SELECT
    * EXCLUDE (stratum, stratum_rows, drawn, new_category, new_installs, new_genres),
    avg(rating) FILTER (NOT held) OVER () AS mu
FROM (
    SELECT *, drawn AND NOT (new_category OR new_installs OR new_genres) AS held
    FROM {{drawn_catalog}}
)
