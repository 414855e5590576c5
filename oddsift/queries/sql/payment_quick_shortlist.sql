SELECT row_number() OVER (ORDER BY ensemble_score DESC, transaction_id) AS rank,
    transaction_id, account_id, merchant_category, transaction_amount, amount_to_account_avg_ratio,
    card_country, merchant_country, ensemble_score,
    coalesce(nullif(concat_ws('; ',
        CASE WHEN abs(zscore) > 3 THEN printf('Z-score %.1fσ vs %s average', zscore, merchant_category) END,
        ${payment_rule_reasons}
    ), ''), 'Elevated ensemble score without any single method crossing its flag threshold') AS explanation
FROM ${partial_ensemble} JOIN ${payment_features} USING (transaction_id)
QUALIFY rank <= 50
