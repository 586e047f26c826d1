-- The listings that are not corrupt, with their counts as numbers.
SELECT * EXCLUDE (digits) REPLACE (
    CASE WHEN regexp_full_match(reviews, ' *[+-]?[0-9]{1,18} *') THEN reviews::BIGINT END
        AS reviews,
    CASE WHEN regexp_full_match(digits, ' *-?[0-9]{1,18} *') THEN digits::BIGINT END
        AS installs
)
FROM (SELECT *, translate(installs, '+/,', '') AS digits FROM {{checked_listings}})
