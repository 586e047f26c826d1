-- How often each genre word occurs in the rated and in the clean rows.
SELECT word, count(*) AS n_rated, count(*) FILTER (kept) AS n_clean, n_clean > 250 AS popular
FROM (
    SELECT
        unnest(coalesce(regexp_split_to_array(genres, '[^\p{L}\p{N}.]+'), [NULL])) AS word,
        row_id = min(row_id) OVER (PARTITION BY app) AS kept
    FROM {{rated_listings}}
)
GROUP BY word
