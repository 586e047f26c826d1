-- The rated rows of the named app that has the most.
WITH rated AS {{rated_listings}}
SELECT * EXCLUDE (last_updated, current_ver, android_ver)
FROM rated
WHERE app = (
    SELECT app FROM rated WHERE app IS NOT NULL GROUP BY app ORDER BY count(*) DESC, app LIMIT 1
)
