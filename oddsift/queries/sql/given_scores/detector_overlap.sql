SELECT zscore_flag, iso_flag, lof_flag, rule_flag, count(*) AS record_count,
    count(*) FILTER (is_synthetic_anomaly = 1) AS positive_count, avg((is_synthetic_anomaly = 1)::INT) AS positive_rate
FROM scenario_payments
GROUP BY ALL
