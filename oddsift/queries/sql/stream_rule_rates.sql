SELECT trade_date, rule_name, count(*) AS record_count, count(*) FILTER (fired) AS fired_count,
    fired_count / record_count AS fired_rate,
    fired_rate > CASE rule_name WHEN 'any_rule' THEN 0.9 ELSE 0.5 END AS is_saturated
FROM (
    SELECT trade_date, settlement_delay_rule, currency_mismatch_rule, rule_flag AS any_rule
    FROM ${rule_scores} JOIN ${distinct_settlements} USING (settlement_id)
) UNPIVOT (fired FOR rule_name IN (settlement_delay_rule, currency_mismatch_rule, any_rule))
GROUP BY trade_date, rule_name
