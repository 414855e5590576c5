SELECT scenario, label, unnest(['zscore', 'isolation_forest', 'lof', 'rule_based', 'ensemble']) AS method,
    unnest([zscore_flag, iso_flag, lof_flag, rule_flag, ensemble_flag]) AS flag,
    unnest([zscore_score, iso_score, lof_score, rule_score, ensemble_score]) AS score
FROM ${scenario_scores}
