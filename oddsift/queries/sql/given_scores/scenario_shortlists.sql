WITH reasons (scenario, id, rule_reasons) AS (
    SELECT 'payment_transactions', transaction_id, ${payment_rule_reasons} FROM ${payment_features}
    UNION ALL
    SELECT 'fund_operations', settlement_id, concat_ws('; ',
        CASE WHEN settlement_date - trade_date > 5
            THEN printf('settlement delayed %d days (>5 day threshold)', settlement_date - trade_date) END,
        CASE WHEN coalesce(settlement_currency != fund_base_currency, true) THEN printf(
            'settlement currency %s ≠ fund base currency %s',
            coalesce(settlement_currency, 'None'), coalesce(fund_base_currency, 'None')
        ) END
    )
    FROM ${distinct_settlements}
)
SELECT scenario, row_number() OVER (PARTITION BY scenario ORDER BY ensemble_score DESC, id) AS rank,
    id AS record_id, group_value, amount, label, ensemble_score, coalesce(claim_text, ${explanation}) AS explanation
FROM ${scenario_scores}
JOIN (SELECT scenario, id, group_value, amount FROM ${simple_scores}) USING (scenario, id)
LEFT JOIN reasons USING (scenario, id)
LEFT JOIN (
    SELECT 'insurance_claims' AS scenario, transaction_id AS id, explanation AS claim_text FROM ${claims_shortlist}
) USING (scenario, id)
QUALIFY rank <= 50
