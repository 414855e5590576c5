WITH blended AS (
    SELECT id AS transaction_id, zscore, zscore_score, rule_score,
        (0.30 * zscore_score + 0.15 * rule_score) / 0.45 AS ensemble_score
    FROM ${simple_scores}
    WHERE scenario = 'payment_transactions'
)
SELECT *, ensemble_score >= quantile_cont(ensemble_score, 0.95) OVER () - 1e-15 AS ensemble_flag FROM blended
