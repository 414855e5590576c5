SELECT transaction_id, first(transaction_id) OVER entries AS original_id, policy_number, loss_dt, claim_amount,
    txn_date_time::DATE - first(txn_date_time::DATE) OVER entries AS days_after_original,
    agent_id != first(agent_id) OVER entries AS other_agent,
    claim_status = 'A' AND count(*) FILTER (claim_status = 'A') OVER entries > 1 AS approved_again
FROM insurance_claims
WINDOW entries AS (PARTITION BY policy_number, loss_dt, claim_amount ORDER BY txn_date_time, transaction_id)
QUALIFY row_number() OVER entries > 1
