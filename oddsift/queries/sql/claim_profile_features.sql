SELECT transaction_id AS id, age, tenure, no_of_family_members, claim_amount, premium_amount, claim_to_premium_ratio,
    days_to_process, any_injury, police_report_available
FROM ${measured_claims}
