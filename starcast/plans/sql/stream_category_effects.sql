-- Category effects over each app's most recently crawled rated update.
WITH newest AS (
    SELECT category, rating
    FROM {{numeric_updates}}
    WHERE isfinite(rating)
    QUALIFY row_number() OVER (
        PARTITION BY app ORDER BY seen_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT category, count(*) AS n, mu, sum(rating - mu) / (count(*) + 10) AS effect
FROM (SELECT *, avg(rating) OVER () AS mu FROM newest)
GROUP BY category, mu
