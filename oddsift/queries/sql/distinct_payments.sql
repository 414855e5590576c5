SELECT DISTINCT * REPLACE (CASE WHEN isfinite(transaction_amount) THEN transaction_amount END AS transaction_amount)
FROM payments
