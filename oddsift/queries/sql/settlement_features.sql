WITH s AS MATERIALIZED ${distinct_settlements}
SELECT settlement_id, fund_id, instrument_type, settlement_amount,
    settlement_date - trade_date AS settlement_days,
    trade_date - min(trade_date) OVER () AS days_since_start,
    list_position(['Low', 'Medium', 'High'], counterparty_risk_rating) AS counterparty_risk_score,
    coalesce(settlement_amount / (
        SELECT avg(settlement_amount) AS mean FROM s AS same WHERE same.fund_id = s.fund_id HAVING abs(mean) > 1e-9
    ), 1) AS fund_concentration_ratio
FROM s
