-- An expression over zscore, group_value, the detectors' results and rule_reasons.
coalesce(nullif(concat_ws('; ',
    CASE WHEN zscore_flag THEN printf('Z-score %.1fσ vs %s average', zscore, group_value) END,
    CASE WHEN iso_flag THEN printf('Isolation Forest anomaly (score %.2f)', iso_score) END,
    CASE WHEN lof_flag THEN printf('LOF density anomaly (score %.2f)', lof_score) END,
    nullif(rule_reasons, '')
), ''), 'Elevated ensemble score without any single method crossing its flag threshold')
