-- Each day's new apps, predicted by the catalog's model and by one of all earlier apps.
WITH apps AS MATERIALIZED (
    SELECT merged.*, make_timestamp(epoch_us(received_at))::DATE AS received_day
    FROM {{clean_catalog_merge}} merged
    LEFT JOIN (SELECT DISTINCT update_id, received_at FROM listing_updates) USING (update_id)
),
means AS MATERIALIZED (
    SELECT day, category, installs, genres, rating, avg(rating) OVER (PARTITION BY day) AS mu
    FROM apps
    JOIN (SELECT DISTINCT received_day AS day FROM apps WHERE update_id IS NOT NULL)
        ON coalesce(received_day < day, true)
),
shelves AS MATERIALIZED (
    SELECT *, sum(rating - mu) OVER level / (count(*) OVER level + 10) AS b1
    FROM means WINDOW level AS (PARTITION BY day, category)
),
tiers AS MATERIALIZED (
    SELECT *, sum(rating - mu - b1) OVER level / (count(*) OVER level + 10) AS b2
    FROM shelves WINDOW level AS (PARTITION BY day, installs)
),
fitted AS MATERIALIZED (
    SELECT *, sum(rating - mu - b1 - b2) OVER level / (count(*) OVER level + 10) AS b3
    FROM tiers WINDOW level AS (PARTITION BY day, genres)
),
effects AS MATERIALIZED {{shrunk_effects}},
subjects AS (SELECT * FROM apps WHERE update_id IS NOT NULL),
scored AS (
    SELECT received_day, rating, pred AS frozen,
        (SELECT min(mu + b1) FROM fitted
            WHERE day = received_day AND category IS NOT DISTINCT FROM new.category)
        + (SELECT min(b2) FROM fitted
            WHERE day = received_day AND installs IS NOT DISTINCT FROM new.installs)
        + (SELECT min(b3) FROM fitted
            WHERE day = received_day AND genres IS NOT DISTINCT FROM new.genres) AS retrained
    FROM {{predicted_rows}} new
)
SELECT
    received_day,
    (SELECT count(*) FROM means WHERE day = received_day) AS n_train,
    count(*) AS n,
    count(frozen) AS n_frozen,
    count(retrained) AS n_retrained,
    sqrt(avg(pow(rating - frozen, 2)) FILTER (retrained IS NOT NULL)) AS rmse_frozen,
    sqrt(avg(pow(rating - retrained, 2)) FILTER (frozen IS NOT NULL)) AS rmse_retrained
FROM scored
GROUP BY received_day
