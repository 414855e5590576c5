WITH marked AS (
    SELECT vendor_id, agent_id, (claim_status = 'D')::INT AS denied,
        (claim_amount > quantile_cont(claim_amount::DOUBLE, 0.95) OVER (PARTITION BY insurance_type) + 1e-6)::INT
            AS high,
        count(*) OVER (PARTITION BY vendor_id, agent_id) AS sent
    FROM insurance_claims
), served AS (
    SELECT *, avg(high) OVER () AS p_high, avg(denied) OVER () AS p_denied FROM marked WHERE vendor_id IS NOT NULL
)
SELECT vendor_id, count(*) AS claim_count, sum(high)::BIGINT AS high_value_count, sum(denied)::BIGINT AS denied_count,
    coalesce(sum(high - p_high) / nullif(sqrt(sum(p_high * (1 - p_high))), 0), 0) AS high_value_z,
    coalesce(sum(denied - p_denied) / nullif(sqrt(sum(p_denied * (1 - p_denied))), 0), 0) AS denied_z,
    high_value_z > 3 OR denied_z > 3 AS is_disproportionate,
    first(agent_id ORDER BY sent DESC, agent_id) AS top_agent_id,
    max(sent) / count(*) AS top_agent_share
FROM served
GROUP BY vendor_id
