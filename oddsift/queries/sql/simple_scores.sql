-- The z-score and the rules of the three labelled domains.
WITH records (scenario, id, group_value, amount, label, first_rule, second_rule, first_weight) AS (
    SELECT 'insurance_claims', transaction_id, insurance_type, claim_amount::DOUBLE, proxy_label,
        coalesce(claim_to_premium_ratio > 10, false), coalesce(state != incident_state, true), 0.7
    FROM ${measured_claims}
    UNION ALL
    SELECT 'payment_transactions', transaction_id, merchant_category, transaction_amount, is_synthetic_anomaly,
        ratio > 5, coalesce(card_country != merchant_country, true), 0.7
    FROM ${distinct_payments}
    JOIN (SELECT transaction_id, amount_to_account_avg_ratio AS ratio FROM ${payment_features}) USING (transaction_id)
    UNION ALL
    SELECT 'fund_operations', settlement_id, instrument_type, settlement_amount, is_synthetic_anomaly,
        settlement_delay_rule, currency_mismatch_rule, 0.6
    FROM ${distinct_settlements} JOIN ${rule_scores} USING (settlement_id)
), baselines AS (
    SELECT scenario, group_value, avg(amount) AS mean, stddev_samp(amount) AS std
    FROM records
    GROUP BY ALL
    HAVING min(amount) < max(amount)
)
SELECT records.*,
    coalesce((amount - mean) / std, 0) AS zscore,
    abs(zscore) > 3 AS zscore_flag,
    least(abs(zscore) / 6, 1) AS zscore_score,
    first_rule OR second_rule AS rule_flag,
    (first_weight * first_rule::INT + (1 - first_weight) * second_rule::INT)::DOUBLE AS rule_score
FROM records LEFT JOIN baselines USING (scenario, group_value)
