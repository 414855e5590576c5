WITH t AS MATERIALIZED ${distinct_transfers}
SELECT transfer_id, account_id, transaction_amount,
    txn_datetime::DATE - account_opened_dt AS days_since_account_opened,
    transaction_amount / 10000 AS pct_of_reporting_threshold,
    (
        SELECT nullif(count(*), 0) FROM t AS earlier
        WHERE earlier.account_id = t.account_id AND earlier.txn_datetime > t.txn_datetime - INTERVAL 24 HOUR
            AND (earlier.txn_datetime, earlier.transfer_id) <= (t.txn_datetime, t.transfer_id)
    ) AS txn_count_last_24h,
    coalesce(transaction_amount / (
        SELECT avg(transaction_amount) AS mean FROM t AS same WHERE same.account_id = t.account_id
        HAVING abs(mean) > 1e-9
    ), 1) AS amount_to_account_avg_ratio,
    list_position(['Low', 'Medium', 'High', 'PEP'], customer_risk_rating) AS customer_risk_score,
    risk_score AS counterparty_country_risk_score,
    coalesce(is_high_risk, false) AS is_high_risk
FROM t LEFT JOIN jurisdictions ON country_code = counterparty_country
