SELECT claims_scoring.* EXCLUDE (claim_zscore, ratio_rule, state_mismatch_rule), claim_zscore AS zscore,
    loss_dt - min(loss_dt) OVER () AS days_since_start,
    ensemble_score >= quantile_cont(ensemble_score, 0.95) OVER () - 1e-15 AS ensemble_flag
FROM claims_scoring JOIN insurance_claims USING (transaction_id)
