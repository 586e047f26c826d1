-- Every listing with the outcome of each audit check.
SELECT
    *,
    rating IS NULL OR isnan(rating) AS rating_missing,
    NOT coalesce(
        regexp_full_match(reviews, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'), false
    ) AS reviews_not_numeric,
    coalesce(unicode(app_size) BETWEEN 65 AND 122, false) AS size_text,
    coalesce(contains(app_type, 'NaN'), false) AS type_nan,
    coalesce(regexp_matches(installs, '^[a-zA-Z,]'), false) AS installs_text
FROM app_listings
