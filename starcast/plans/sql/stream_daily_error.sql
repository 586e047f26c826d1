-- The catalog model's error on the feed, per crawl day.
SELECT
    make_timestamp(epoch_us(seen_at))::DATE AS seen_day,
    count(*) AS n,
    count(pred) AS n_scored,
    avg(rating - pred) AS mean_error,
    sqrt(avg(pow(rating - pred, 2))) AS rmse_scored
FROM {{scored_updates}}
WHERE isfinite(rating)
GROUP BY seen_day
