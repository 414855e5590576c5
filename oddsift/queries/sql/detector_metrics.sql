WITH scores AS MATERIALIZED ${simple_scores},
votes AS (
    SELECT scenario, 'zscore' AS method, label, zscore_flag AS flag, zscore_score AS score FROM scores
    UNION ALL
    SELECT scenario, 'rule_based', label, rule_flag, rule_score FROM scores
)
SELECT scenario, method, "precision", recall, f1, roc_auc, n_flagged, flagged_rate, tn, fp, fn, tp
FROM ${vote_metrics}
