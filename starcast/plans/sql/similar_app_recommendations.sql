-- For each app, the five others that share the largest part of its genre words, by all pairs.
WITH apps AS MATERIALIZED (SELECT row_id, app, pred FROM {{tuned_model_rows}}),
words AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS n
    FROM (SELECT DISTINCT row_id, word FROM {{genre_word_rows}} WHERE word <> '')
),
pairs AS (
    SELECT
        own.row_id, other.row_id AS similar_row_id,
        count(*) / (own.n + other.n - count(*)) AS similarity
    FROM words AS own JOIN words AS other ON own.word = other.word AND own.row_id <> other.row_id
    GROUP BY own.row_id, other.row_id, own.n, other.n
),
chosen AS (
    SELECT pairs.*, row_number() OVER ranking AS place
    FROM pairs JOIN apps ON apps.row_id = similar_row_id
    WINDOW ranking AS (
        PARTITION BY pairs.row_id ORDER BY similarity DESC, round(pred, 6) DESC, similar_row_id
    )
    QUALIFY place <= 5
)
SELECT
    own.row_id, place::INTEGER AS place, own.app,
    similar_row_id, other.app AS similar_app, similarity, other.pred
FROM chosen
JOIN apps AS own USING (row_id)
JOIN apps AS other ON other.row_id = similar_row_id
