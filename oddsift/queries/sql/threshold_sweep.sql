WITH levels AS (
    SELECT round(ensemble_score, 9) AS threshold, count(*) AS n, count(*) FILTER (is_synthetic_anomaly = 1) AS hits
    FROM ${partial_ensemble} JOIN ${distinct_payments} USING (transaction_id)
    GROUP BY ALL
), swept AS (
    SELECT row_number() OVER falling AS point_no, threshold,
        (sum(n) OVER falling)::BIGINT AS n_flagged, (sum(hits) OVER falling)::BIGINT AS tp,
        sum(hits) OVER () AS positives, sum(n - hits) OVER () AS negatives
    FROM levels
    WINDOW falling AS (ORDER BY threshold DESC)
)
SELECT point_no, threshold, n_flagged, tp, n_flagged - tp AS fp, tp / n_flagged AS "precision",
    tp / greatest(positives, 1) AS recall, fp / greatest(negatives, 1) AS fpr, 2 * tp / (n_flagged + positives) AS f1,
    row_number() OVER (ORDER BY f1 DESC, point_no) = 1 AS is_best_f1
FROM swept
