-- The rated rows of the repeated apps.
SELECT *, row_id = min(row_id) OVER (PARTITION BY app) AS kept
FROM {{rated_listings}}
QUALIFY count(*) OVER (PARTITION BY app) > 1
