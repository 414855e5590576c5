WITH p AS MATERIALIZED ${distinct_payments},
categories AS (
    SELECT merchant_category, avg(transaction_amount) AS mean, stddev_samp(transaction_amount) AS std
    FROM p
    WHERE txn_datetime < '2024-03-01'
    GROUP BY ALL
    HAVING min(transaction_amount) < max(transaction_amount)
), accounts AS (
    SELECT account_id, avg(transaction_amount) AS usual
    FROM p
    WHERE txn_datetime < '2024-03-01'
    GROUP BY ALL
    HAVING abs(usual) > 1e-9
)
SELECT transaction_id,
    coalesce((transaction_amount - mean) / std, 0) AS zscore,
    coalesce(transaction_amount / usual, 1) AS amount_ratio,
    abs(zscore) > 3 AS zscore_flag,
    amount_ratio > 5 AS amount_spike_rule,
    coalesce(card_country != merchant_country, true) AS geo_mismatch_rule,
    (2 * least(abs(zscore) / 6, 1) + 0.7 * amount_spike_rule::INT + 0.3 * geo_mismatch_rule::INT) / 3 AS alert_score
FROM p LEFT JOIN categories USING (merchant_category) LEFT JOIN accounts USING (account_id)
WHERE txn_datetime >= '2024-03-01' AND (zscore_flag OR amount_spike_rule OR geo_mismatch_rule)
