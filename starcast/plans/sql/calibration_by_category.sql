-- Predicted against actual holdout ratings, per category.
SELECT category, avg(pred) AS p, avg(rating) AS r, r - p AS diff
FROM {{holdout_scores}}
GROUP BY category
