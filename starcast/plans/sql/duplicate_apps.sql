-- The repeated apps, ranked.
SELECT app, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, app NULLS LAST) AS place
FROM {{rated_listings}}
GROUP BY app
HAVING count(*) > 1
