WITH summary AS (
    SELECT agent_id, agent_name, count(*) AS claim_count, sum(claim_amount) AS total_claim_amount,
        avg((incident_state != agents.state)::INT) AS out_of_territory_rate
    FROM insurance_claims LEFT JOIN agents USING (agent_id)
    GROUP BY ALL
), fenced AS (
    SELECT *, quantile_cont(claim_count, [0.25, 0.75]) OVER () AS n,
        quantile_cont(total_claim_amount::DOUBLE, [0.25, 0.75]) OVER () AS a,
        quantile_cont(out_of_territory_rate, [0.25, 0.75]) OVER () AS r
    FROM summary
)
SELECT * EXCLUDE (n, a, r),
    claim_count - n[2] - 1.5 * (n[2] - n[1]) > 1e-7 AS high_volume,
    total_claim_amount - a[2] - 1.5 * (a[2] - a[1]) > 1e-7 AS high_value,
    coalesce(out_of_territory_rate - r[2] - 1.5 * (r[2] - r[1]) > 1e-7, false) AS high_out_of_territory
FROM fenced
