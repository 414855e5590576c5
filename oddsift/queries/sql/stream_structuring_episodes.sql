WITH near AS (
    SELECT *, txn_datetime - lag(txn_datetime) OVER (PARTITION BY account_id ORDER BY txn_datetime) AS gap
    FROM ${distinct_transfers}
    WHERE account_id IS NOT NULL AND transaction_amount BETWEEN 8000 AND 10000
), numbered AS (
    SELECT *, count(*) FILTER (gap >= INTERVAL 24 HOUR) OVER (PARTITION BY account_id ORDER BY txn_datetime) AS episode
    FROM near
)
SELECT account_id, min(txn_datetime) AS first_txn_datetime, max(txn_datetime) AS last_txn_datetime,
    count(*) AS transfer_count, sum(transaction_amount) AS total_amount
FROM numbered
GROUP BY account_id, episode
HAVING count(*) >= 3
