WITH cells AS MATERIALIZED (
    FROM (
        SELECT trade_date < '2024-08-01' AS past,
            COLUMNS(['settlement_amount', 'settlement_days',
                'counterparty_risk_score', 'fund_concentration_ratio'])::DOUBLE
        FROM ${settlement_features}
        JOIN (SELECT DISTINCT settlement_id, trade_date FROM settlements) USING (settlement_id)
    ) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (past))))
), deciles AS (
    SELECT feature, quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) FILTER (past) AS edges
    FROM cells
    GROUP BY feature
), bins AS (
    SELECT feature, count(*) FILTER (past) AS earlier, count(*) FILTER (NOT past) AS later
    FROM cells JOIN deciles USING (feature)
    GROUP BY feature, list_sum([(x > edge + 1e-13 * abs(edge))::INT FOR edge IN edges])
), shares AS (
    SELECT *, (earlier + 0.5) / sum(earlier + 0.5) OVER whole AS p, (later + 0.5) / sum(later + 0.5) OVER whole AS q
    FROM bins
    WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, sum(earlier)::BIGINT AS past_rows, sum(later)::BIGINT AS new_rows,
    CASE WHEN past_rows > 0 AND new_rows > 0 THEN sum((q - p) * ln(q / p)) END AS stability_index,
    ['stable', 'shifting', 'drifted'][1 + (stability_index > 0.1)::INT + (stability_index > 0.25)::INT] AS verdict
FROM shares
GROUP BY feature
