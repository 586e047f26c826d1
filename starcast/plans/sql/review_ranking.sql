-- Each train app's place by reviews, in both directions.
SELECT
    row_id,
    app,
    reviews,
    row_number() OVER (ORDER BY reviews DESC NULLS LAST, row_id) AS place_desc,
    row_number() OVER (ORDER BY reviews NULLS LAST, row_id) AS place_asc
FROM {{split_catalog}}
WHERE NOT held
