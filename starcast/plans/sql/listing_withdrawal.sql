-- Each clean app and its prediction, before and after all picked rows are deleted.
WITH remaining AS (SELECT * FROM app_listings ANTI JOIN row_picks USING (row_id)),
original AS {{shrunk_model_rows}},
final AS (WITH app_listings AS (SELECT * FROM remaining) SELECT * FROM {{shrunk_model_rows}})
SELECT
    original.row_id AS old_row_id, original.app, original.pred AS old_pred,
    CASE
        WHEN final.row_id IS NULL THEN 'removed'
        WHEN final.row_id = original.row_id THEN 'kept'
        ELSE 'replaced'
    END AS outcome,
    final.row_id, final.rating, final.pred
FROM original LEFT JOIN final ON original.app IS NOT DISTINCT FROM final.app
