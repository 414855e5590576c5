WITH quality AS MATERIALIZED (SELECT avg(roc_auc) AS auc FROM ${claims_method_comparison})
SELECT count(*) AS claim_count, avg(proxy_label) AS label_prevalence,
    avg(zscore_flag::INT) AS zscore_flag_rate, avg(iso_flag::INT) AS iso_flag_rate,
    avg(lof_flag::INT) AS lof_flag_rate, avg(rule_flag::INT) AS rule_flag_rate,
    max(abs(claim_zscore)) AS max_abs_zscore, count(*) FILTER (zscore_flag) = 0 AS warn_no_zscore_flags,
    (SELECT auc FROM quality) AS mean_auc, (SELECT coalesce(auc < 0.55, false) FROM quality) AS warn_weak_label
FROM claims_scoring
