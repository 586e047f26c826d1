-- The listings, followed by each update once in order of arrival.
SELECT *, NULL::BIGINT AS update_id FROM app_listings
UNION ALL BY NAME
SELECT
    (SELECT coalesce(max(row_id), 0) FROM app_listings)
        + row_number() OVER (ORDER BY received_at, update_id) AS row_id,
    * EXCLUDE (received_at, seen_at)
FROM (SELECT DISTINCT * FROM listing_updates)
