SELECT 'ratio_rule' AS rule_name, insurance_type AS group_value, count(*) AS record_count,
    count(*) FILTER (claim_to_premium_ratio > 10) / count(*) AS fired_rate, calibrated_limit,
    count(*) FILTER (claim_to_premium_ratio > calibrated_limit * (1 + 1e-13)) / count(*) AS calibrated_rate
FROM (
    SELECT *, quantile_cont(claim_to_premium_ratio, 0.95) OVER (PARTITION BY insurance_type) AS calibrated_limit
    FROM ${measured_claims}
)
GROUP BY ALL
