-- The holdout error at every penalty, row by row, of the enclosing statement's `unexplained`
-- (held, level, residual).
SELECT lam, sqrt(favg(pow(residual - total / (n + lam), 2))) AS rmse
FROM (
    SELECT *, unnest(range(1601)) / 4 AS lam
    FROM (
        SELECT
            residual,
            sum(residual) FILTER (NOT held) OVER (PARTITION BY level) AS total,
            count(*) FILTER (NOT held) OVER (PARTITION BY level) AS n
        FROM unexplained
        QUALIFY held
        UNION ALL SELECT NULL, NULL, NULL
    )
)
GROUP BY lam
