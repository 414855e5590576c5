-- The register with each claim's own features and its proxy label.
SELECT *,
    report_dt - loss_dt AS days_to_process,
    CASE WHEN premium_amount > 0 THEN claim_amount::DOUBLE / premium_amount::DOUBLE END AS claim_to_premium_ratio,
    (incident_severity IS NOT DISTINCT FROM 'Total Loss')::INT AS proxy_label
FROM insurance_claims
