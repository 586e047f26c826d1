-- The tuned model's prediction for each app without a rating.
WITH effects AS MATERIALIZED {{tuned_effects}},
subjects AS (
    SELECT row_id, app, category, installs, genres
    FROM {{numeric_listings}}
    WINDOW same_app AS (PARTITION BY app)
    QUALIFY row_id = min(row_id) OVER same_app
        AND count(*) FILTER (isfinite(rating)) OVER same_app = 0
)
SELECT * FROM {{predicted_rows}}
