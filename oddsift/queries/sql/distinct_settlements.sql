SELECT DISTINCT * REPLACE (CASE WHEN isfinite(settlement_amount) THEN settlement_amount END AS settlement_amount)
FROM settlements
