-- The ten apps of each category that the tuned model rates highest.
SELECT
    category,
    (row_number() OVER (PARTITION BY category ORDER BY round(pred, 6) DESC, row_id))::INTEGER
        AS place,
    row_id, app, rating, pred
FROM {{tuned_model_rows}}
QUALIFY place <= 10
