SELECT risk_segmentation, nullif(count(transaction_id), 0) AS claim_count,
    sum((claim_status = 'A')::INT)::BIGINT AS approved_count,
    avg(claim_amount) AS avg_claim_amount, avg(premium_amount) AS avg_premium_amount,
    sum(is_top_100_anomaly::INT)::BIGINT AS flagged_count, avg(ensemble_score) AS avg_ensemble_score,
    approved_count / claim_count AS approval_rate, flagged_count / claim_count AS flagged_rate
FROM (VALUES ('L'), ('M'), ('H')) AS segments (risk_segmentation) LEFT JOIN ${ranked_claims} USING (risk_segmentation)
GROUP BY risk_segmentation
