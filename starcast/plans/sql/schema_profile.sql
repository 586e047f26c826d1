-- Each column's type, counts and first four values at three stages of cleaning.
WITH staged AS (
    SELECT 'raw' AS stage, COLUMNS(*)::VARCHAR FROM app_listings
    UNION ALL SELECT 'checked', COLUMNS(*)::VARCHAR FROM {{checked_listings}}
    UNION ALL SELECT 'clean', COLUMNS(*)::VARCHAR FROM {{catalog_clean}}
    -- A row without a row_id keeps an empty stage in the result.
    UNION ALL BY NAME SELECT unnest(['raw', 'checked', 'clean']) AS stage
),
entries AS (
    SELECT
        *,
        CASE
            WHEN column_name = 'rating' THEN 'double'
            WHEN stage = 'clean' AND column_name IN ('reviews', 'installs') THEN 'bigint'
            ELSE 'string'
        END AS data_type
    FROM staged
    UNPIVOT INCLUDE NULLS (entry FOR column_name IN (COLUMNS(* EXCLUDE (stage, row_id))))
),
described AS (
    SELECT
        stage,
        column_name,
        data_type,
        count(row_id) AS n_rows,
        count(row_id) FILTER (entry IS NULL OR (data_type = 'double' AND entry LIKE '%nan'))
            AS n_missing,
        coalesce(list(entry ORDER BY row_id::BIGINT) FILTER (row_id IS NOT NULL), [])[:4] AS firsts
    FROM entries
    GROUP BY stage, column_name, data_type
)
SELECT
    * EXCLUDE (firsts),
    if(data_type = 'string', firsts, NULL) AS first_texts,
    if(data_type = 'string', NULL, firsts)::DOUBLE[] AS first_numbers
FROM described
