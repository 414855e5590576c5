-- The metrics of an enclosing table votes (scenario, method, label, flag, score), with the AUC from mid-ranks.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY scenario, method ORDER BY score)
        + (count(*) OVER (PARTITION BY scenario, method, score) - 1) / 2 AS mid_rank
    FROM votes
)
SELECT scenario, method,
    count(*) FILTER (NOT flag AND label != 1) AS tn, count(*) FILTER (flag AND label != 1) AS fp,
    count(*) FILTER (NOT flag AND label = 1) AS fn, count(*) FILTER (flag AND label = 1) AS tp,
    tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (avg(mid_rank) FILTER (label = 1) - (tp + fn + 1) / 2) / nullif(tn + fp, 0) AS roc_auc,
    tp + fp AS n_flagged, avg(flag::INT) AS flagged_rate
FROM ranked
GROUP BY scenario, method
