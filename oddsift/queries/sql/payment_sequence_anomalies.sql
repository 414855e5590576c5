WITH steps AS (
    SELECT *,
        lag(merchant_category) OVER (PARTITION BY account_id ORDER BY txn_datetime, transaction_id) AS previous_category
    FROM ${distinct_payments}
    WHERE account_id IS NOT NULL AND merchant_category IS NOT NULL
    QUALIFY previous_category IS NOT NULL
), counted AS (
    SELECT transaction_id, account_id, previous_category, merchant_category,
        count(*) OVER (PARTITION BY previous_category, merchant_category)
            / count(*) OVER (PARTITION BY previous_category) AS overall_probability,
        row_number() OVER (PARTITION BY account_id, previous_category ORDER BY txn_datetime, transaction_id) - 1
            AS prior_steps,
        row_number() OVER (
            PARTITION BY account_id, previous_category, merchant_category ORDER BY txn_datetime, transaction_id
        ) - 1 AS prior_same
    FROM steps
), judged AS (
    SELECT *, -ln((prior_same + 10 * overall_probability) / (prior_steps + 10)) AS surprise FROM counted
)
SELECT *, round(surprise, 9) > (SELECT quantile_cont(round(surprise, 9), 0.95) FROM judged) + 1e-13 AS is_unusual
FROM judged
