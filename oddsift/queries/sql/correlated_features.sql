-- An expression: the correlated claim features in their order.
[
    'claim_amount', 'premium_amount', 'age', 'tenure', 'no_of_family_members', 'days_to_process',
    'claim_to_premium_ratio', 'customer_claim_frequency', 'incident_hour_of_the_day', 'any_injury',
    'police_report_available'
]
