SELECT *, MAP {
    'zscore': 'Z-score', 'isolation_forest': 'Isolation Forest',
    'lof': 'Local Outlier Factor', 'rule_based': 'Rule-based'
}[method] AS title
FROM ${scenario_comparison}
WHERE scenario = 'insurance_claims' AND method != 'ensemble'
