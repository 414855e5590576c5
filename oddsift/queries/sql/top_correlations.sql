WITH pairs AS (
    SELECT *, list_position(${correlated_features}, feature_a) AS a,
        list_position(${correlated_features}, feature_b) AS b
    FROM ${correlation_matrix}
)
SELECT row_number() OVER (ORDER BY round(abs(correlation), 12) DESC, a, b) AS rank, feature_a, feature_b, correlation
FROM pairs
WHERE a < b AND correlation IS NOT NULL
QUALIFY rank <= 10
