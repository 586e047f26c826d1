-- The drawn rows.
SELECT row_id, app, rating, stratum, stratum_rows FROM {{drawn_catalog}} WHERE drawn
