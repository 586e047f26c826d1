-- The lowest point of each sweep.
SELECT stage, factor, lam, rmse
FROM {{penalty_curves}}
QUALIFY row_number() OVER (PARTITION BY stage ORDER BY rmse, lam) = 1
