-- The tuned model's holdout errors by the number of digits of the review count.
SELECT
    if(reviews >= 0, length(reviews::VARCHAR), NULL)::INTEGER AS review_digits,
    count(*) AS n,
    avg(rating - pred) AS mean_error,
    sqrt(avg(pow(rating - pred, 2))) AS rmse,
    count(*) FILTER (abs(rating - pred) > 1) AS n_over_one
FROM {{tuned_model_rows}}
WHERE held
GROUP BY review_digits
