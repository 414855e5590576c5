WITH RECURSIVE links AS (
    SELECT agent_id, vendor_id, count(*) AS claims, sum(claim_amount) AS amount
    FROM insurance_claims
    WHERE vendor_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) FILTER (claim_status = 'D') >= greatest(3, count(*) / 2)
), reached (agent_id, other) AS (
    SELECT agent_id, agent_id FROM links
    UNION
    SELECT reached.agent_id, back.agent_id
    FROM reached JOIN links ON links.agent_id = other JOIN links AS back USING (vendor_id)
), placed AS (
    FROM links JOIN (SELECT agent_id, min(other) AS ring_id FROM reached GROUP BY agent_id) USING (agent_id)
), rings AS (
    SELECT ring_id, count(DISTINCT agent_id) AS ring_agents, count(DISTINCT vendor_id) AS ring_vendors,
        sum(claims)::BIGINT AS ring_claims, sum(amount) AS ring_claim_amount
    FROM placed
    GROUP BY ring_id
)
FROM (
    SELECT 'agent' AS member_type, agent_id AS member_id, ring_id FROM placed
    UNION
    SELECT 'vendor', vendor_id, ring_id FROM placed
) JOIN rings USING (ring_id)
