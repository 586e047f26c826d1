-- The span of installs in each category.
SELECT category, count(*) AS n, min(installs) AS min_installs, max(installs) AS max_installs
FROM {{catalog_clean}}
GROUP BY category
