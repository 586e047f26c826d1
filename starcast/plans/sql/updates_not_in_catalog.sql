-- The updates that equal no listing.
WITH offered AS (
    SELECT update_id, struct_pack(*COLUMNS(* EXCLUDE (update_id, received_at, seen_at))) AS listing
    FROM listing_updates
),
stored AS (SELECT struct_pack(*COLUMNS(* EXCLUDE (row_id))) AS known FROM app_listings)
SELECT * EXCLUDE (received_at, seen_at)
FROM listing_updates
WHERE update_id NOT IN (
    SELECT update_id FROM offered SEMI JOIN stored ON listing IS NOT DISTINCT FROM known
)
