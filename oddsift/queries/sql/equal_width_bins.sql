-- The histogram of an enclosing table observed (measure, x, bins).
WITH ranges AS (
    SELECT measure, bins, min(x) - (min(x) = max(x))::INT / 2 AS lo, max(x) + (min(x) = max(x))::INT / 2 AS hi
    FROM observed
    GROUP BY ALL
), placed AS (
    SELECT measure, least(bins - 1, floor(bins * (x - lo) / (hi - lo) + 1e-9))::INT AS bin_no, count(*) AS n
    FROM observed JOIN ranges USING (measure, bins)
    GROUP BY ALL
)
SELECT measure, bin_no, lo + bin_no * (hi - lo) / bins AS bin_lo, lo + (bin_no + 1) * (hi - lo) / bins AS bin_hi,
    coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM ranges) LEFT JOIN placed USING (measure, bin_no)
