-- The clean apps at each valid rating.
SELECT rating, count(*) AS n FROM {{catalog_clean}} WHERE rating <= 5 GROUP BY rating
