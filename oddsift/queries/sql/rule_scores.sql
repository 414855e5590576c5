SELECT settlement_id,
    coalesce(settlement_date - trade_date > 5, false) AS settlement_delay_rule,
    coalesce(settlement_currency != fund_base_currency, true) AS currency_mismatch_rule,
    settlement_delay_rule OR currency_mismatch_rule AS rule_flag,
    (0.6 * settlement_delay_rule::INT + 0.4 * currency_mismatch_rule::INT)::DOUBLE AS rule_score
FROM ${distinct_settlements}
