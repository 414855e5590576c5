SELECT insurance_type, strftime(loss_dt, '%Y-%m') AS loss_month, count(*) AS total_claims,
    count(*) FILTER (claim_status = 'A') AS approved_count, count(*) FILTER (claim_status = 'D') AS denied_count,
    sum(claim_amount) AS total_claim_amount
FROM ${claims_upsert}
GROUP BY ALL
