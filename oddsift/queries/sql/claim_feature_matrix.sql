WITH features AS ${claim_profile_features}
FROM (SELECT id AS transaction_id, feature, z FROM ${standardized_cells})
PIVOT (any_value(z) FOR feature IN (
    'age', 'tenure', 'no_of_family_members', 'claim_amount', 'premium_amount', 'claim_to_premium_ratio',
    'days_to_process', 'any_injury', 'police_report_available'
))
