-- Every spelling of the install count.
SELECT
    installs_text,
    n,
    coalesce(regexp_matches(installs_text, '^[a-zA-Z,]'), false) AS rejected,
    CASE WHEN regexp_full_match(digits, ' *-?[0-9]{1,18} *') THEN digits::BIGINT END AS installs
FROM (
    SELECT installs AS installs_text, translate(installs, '+/,', '') AS digits, count(*) AS n
    FROM app_listings
    GROUP BY ALL
)
