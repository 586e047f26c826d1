-- The records as listings.
SELECT
    row_id,
    texts[1] AS app,
    texts[2] AS category,
    CASE WHEN regexp_full_match(texts[3], 'NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN texts[3]::DOUBLE
    END AS rating,
    texts[4] AS reviews,
    texts[5] AS app_size,
    texts[6] AS installs,
    texts[7] AS app_type,
    texts[8] AS price,
    texts[9] AS content_rating,
    texts[10] AS genres,
    texts[11] AS last_updated,
    texts[12] AS current_ver,
    texts[13] AS android_ver
FROM (
    SELECT row_id, [nullif(nullif(field, ''), 'NA') FOR field IN fields] AS texts
    FROM {{csv_records}}
)
