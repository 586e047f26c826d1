-- Histograms of the enclosing statement's `samples` (factor, x, bins).
WITH sized AS (
    SELECT *, (max(x) OVER whole - min(x) OVER whole) / (bins - 1) AS width
    FROM samples
    WINDOW whole AS (PARTITION BY factor)
),
placed AS (
    SELECT *, if(width < 1e-11, 0, ceil(round(x / width, 9) - 0.5))::BIGINT AS bin FROM sized
),
every_bin AS (
    SELECT
        factor,
        width,
        min(x) AS low,
        min(bin) AS first,
        unnest(range(min(bin), max(bin) + 1)) AS bin
    FROM placed
    GROUP BY factor, width
)
SELECT
    factor,
    (bin - first + 1)::INTEGER AS bin_no,
    if(every_bin.width < 1e-11, low, bin * every_bin.width) AS bin_center,
    count(x) AS n
FROM every_bin LEFT JOIN placed USING (factor, bin)
GROUP BY ALL
