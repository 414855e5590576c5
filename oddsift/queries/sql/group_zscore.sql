SELECT id AS transaction_id, group_value AS insurance_type, zscore AS claim_zscore, zscore_flag, zscore_score
FROM ${simple_scores}
WHERE scenario = 'insurance_claims'
