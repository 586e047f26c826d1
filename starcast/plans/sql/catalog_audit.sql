-- The catalog's shape and defect counts.
UNPIVOT (
    SELECT
        count(*) AS "rows",
        13::BIGINT AS "columns",
        count(*) FILTER (rating_missing) AS rating_missing,
        count(*) FILTER (reviews_not_numeric) AS reviews_not_numeric,
        count(*) FILTER (size_text) AS size_text,
        count(*) FILTER (type_nan) AS type_nan,
        count(*) FILTER (installs_text) AS installs_text
    FROM {{listing_defects}}
) ON COLUMNS(*) INTO NAME check_name VALUE total
