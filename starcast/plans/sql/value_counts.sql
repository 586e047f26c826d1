-- Frequency tables of the raw and the rated listings.
WITH entries AS (
    SELECT 'raw' AS stage, column_name, value_text
    FROM app_listings UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (app_size, app_type))
    UNION ALL
    SELECT 'rated', column_name, value_text
    FROM {{rated_listings}} UNPIVOT INCLUDE NULLS (
        value_text FOR column_name IN (app_type, installs, price, content_rating, genres, app)
    )
)
SELECT stage, column_name, value_text, count(*) AS n FROM entries GROUP BY ALL
