-- The cells of an enclosing table features (id, ...), filled with medians and standardised.
WITH filled AS (
    SELECT id, feature, coalesce(x, median(x) OVER (PARTITION BY feature), 0) AS x
    FROM (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM features)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (id))))
), measured AS (
    SELECT feature, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN 1 / stddev_pop(x) ELSE 0 END AS scale
    FROM filled
    GROUP BY feature
)
SELECT id, feature, x, scale, (x - mean) * scale AS z FROM filled JOIN measured USING (feature)
