-- One row per claim and key measure.
SELECT * FROM (
    SELECT COLUMNS(['claim_amount', 'premium_amount', 'days_to_process', 'claim_to_premium_ratio'])::DOUBLE
    FROM ${measured_claims}
) UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(*)))
