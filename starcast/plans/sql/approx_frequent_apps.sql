-- The apps with at least a thousandth of all rows.
SELECT app, count(*) AS n_estimate
FROM app_listings
GROUP BY app
HAVING count(*) * 1000 >= (SELECT count(*) FROM app_listings)
