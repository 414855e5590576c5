WITH p AS (SELECT *, strftime(posted_at, '%Y-%m') AS posted FROM ${distinct_payments})
SELECT load_month, merchant_category, count(*) AS amount_count, avg(transaction_amount) AS mean_amount,
    stddev_samp(transaction_amount) AS std_amount, mean_amount + 3 * std_amount AS upper_threshold
FROM (SELECT DISTINCT posted AS load_month FROM p) JOIN p ON posted <= load_month
WHERE merchant_category IS NOT NULL AND transaction_amount IS NOT NULL
GROUP BY load_month, merchant_category
