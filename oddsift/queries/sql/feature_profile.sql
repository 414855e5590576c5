SELECT count(*) AS claim_count,
    count(*) FILTER (report_dt < loss_dt) AS negative_gap_count,
    count(*) FILTER (premium_amount = 0) AS zero_premium_count,
    count(*) FILTER (vendor_id IS NULL) AS no_vendor_count,
    avg((vendor_id IS NULL)::INT) AS no_vendor_share,
    avg(coalesce(state != incident_state, true)::INT) AS state_mismatch_rate,
    median(days_to_process) AS median_days_to_process,
    median(claim_to_premium_ratio) AS median_ratio,
    max(customer_claim_frequency) AS max_claim_frequency
FROM ${claims_import}
