WITH p AS MATERIALIZED ${distinct_payments}
SELECT * EXCLUDE (is_synthetic_anomaly, posted_at),
    hour(txn_datetime) AS transaction_hour,
    (epoch_us(txn_datetime) - min(epoch_us(txn_datetime)) OVER ()) // 86400000000 AS days_since_start,
    MAP {
        'Grocery': 1, 'Restaurant': 1, 'Gas Station': 2, 'Electronics': 3,
        'Travel': 3, 'Online Retail': 4, 'Utility': 1, 'ATM Withdrawal': 5
    }[merchant_category] AS merchant_risk_score,
    (
        SELECT nullif(count(*), 0) FROM p AS earlier
        WHERE earlier.account_id = p.account_id AND earlier.txn_datetime > p.txn_datetime - INTERVAL 1 HOUR
            AND (earlier.txn_datetime, earlier.transaction_id) <= (p.txn_datetime, p.transaction_id)
    ) AS txn_count_last_1h,
    coalesce(transaction_amount / (
        SELECT avg(transaction_amount) AS mean FROM p AS same WHERE same.account_id = p.account_id
        HAVING abs(mean) > 1e-9
    ), 1) AS amount_to_account_avg_ratio
FROM p
