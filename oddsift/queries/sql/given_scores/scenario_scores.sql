SELECT 'insurance_claims' AS scenario, 'proxy' AS label_type, transaction_id AS id, proxy_label AS label, *
FROM scenario_insurance
UNION ALL BY NAME
SELECT 'payment_transactions' AS scenario, 'true' AS label_type, transaction_id AS id, is_synthetic_anomaly AS label, *
FROM scenario_payments
UNION ALL BY NAME
SELECT 'fund_operations' AS scenario, 'true' AS label_type, settlement_id AS id, is_synthetic_anomaly AS label, *
FROM scenario_funds
