-- The clean apps whose name is irregular.
SELECT * FROM (
    SELECT
        row_id,
        app,
        CASE
            WHEN coalesce(replace(app, ' ', ''), '') = '' THEN 'missing'
            WHEN NOT regexp_matches(app, '\p{L}') THEN 'no_letter'
            WHEN regexp_matches(app, '^ | $|  ') THEN 'spacing'
            WHEN regexp_matches(app, '[^ -~]') THEN 'non_ascii'
        END AS reason
    FROM {{catalog_clean}}
)
WHERE reason IS NOT NULL
