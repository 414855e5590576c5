WITH p AS MATERIALIZED ${distinct_payments}
SELECT p.transaction_id, count(earlier.transaction_amount) AS prior_count,
    avg(earlier.transaction_amount) AS prior_avg_amount,
    coalesce(CASE WHEN abs(prior_avg_amount) > 1e-9 THEN p.transaction_amount / prior_avg_amount END, 1)
        AS amount_to_prior_avg_ratio,
    amount_to_prior_avg_ratio > 5 AS historical_spike
FROM p LEFT JOIN p AS earlier ON earlier.account_id = p.account_id AND earlier.txn_datetime < p.txn_datetime
GROUP BY p.transaction_id, p.transaction_amount
