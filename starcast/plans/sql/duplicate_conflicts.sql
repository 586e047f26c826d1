-- Where the rows of each repeated app disagree.
WITH repeated AS (SELECT * EXCLUDE (row_id, kept) FROM {{duplicate_app_rows}}),
variants AS (SELECT *, count(*) AS copies FROM repeated GROUP BY ALL)
SELECT
    app,
    sum(copies)::BIGINT AS n,
    count(*) AS n_variants,
    list_where(
        [
            'category', 'rating', 'reviews', 'app_size', 'installs', 'app_type', 'price',
            'content_rating', 'genres', 'last_updated', 'current_ver', 'android_ver'
        ],
        [
            count(DISTINCT [category]) > 1, count(DISTINCT [rating]) > 1,
            count(DISTINCT [reviews]) > 1, count(DISTINCT [app_size]) > 1,
            count(DISTINCT [installs]) > 1, count(DISTINCT [app_type]) > 1,
            count(DISTINCT [price]) > 1, count(DISTINCT [content_rating]) > 1,
            count(DISTINCT [genres]) > 1, count(DISTINCT [last_updated]) > 1,
            count(DISTINCT [current_ver]) > 1, count(DISTINCT [android_ver]) > 1
        ]
    ) AS differing,
    min(rating) AS min_rating,
    max(rating) AS max_rating
FROM variants
GROUP BY app
