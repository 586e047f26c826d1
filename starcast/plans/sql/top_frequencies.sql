-- The twenty most frequent values of five columns.
SELECT
    column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value_text NULLS LAST))::INTEGER
        AS place,
    value_text,
    n
FROM {{value_counts}}
WHERE stage = 'raw' OR column_name IN ('price', 'genres', 'app')
QUALIFY place <= 20
