-- The additive model of the enclosing statement's `model_input`: clean rows with `mu`, three
-- `penalties` and a flag `fits`. Rows that fit make the effects; all rows receive them.
WITH one AS (
    SELECT *, sum(rating - mu) FILTER (fits) OVER level
        / (count(*) FILTER (fits) OVER level + penalties[1]) AS b_category
    FROM model_input
    WINDOW level AS (PARTITION BY category)
),
two AS (
    SELECT *, sum(rating - mu - b_category) FILTER (fits) OVER level
        / (count(*) FILTER (fits) OVER level + penalties[2]) AS b_installs
    FROM one
    WINDOW level AS (PARTITION BY installs)
),
three AS (
    SELECT *, sum(rating - mu - b_category - b_installs) FILTER (fits) OVER level
        / (count(*) FILTER (fits) OVER level + penalties[3]) AS b_genres
    FROM two
    WINDOW level AS (PARTITION BY genres)
)
SELECT *, mu + b_category + b_installs + b_genres AS pred FROM three
