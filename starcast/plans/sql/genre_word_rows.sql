-- Each clean app once per word of its genres.
SELECT
    row_id,
    generate_subscripts(words, 1)::INTEGER AS word_no,
    unnest(words) AS word,
    app,
    category,
    rating
FROM (
    SELECT *, coalesce(regexp_split_to_array(genres, '[^\p{L}\p{N}.]+'), [NULL]) AS words
    FROM {{catalog_clean}}
)
