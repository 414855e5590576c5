WITH counts (table_name, check_name, column_name, violations) AS (
    SELECT 'claim_feed', check_name, column_name, count(*) FILTER (offends) FROM ${feed_checks} GROUP BY ALL
    UNION ALL
    SELECT 'claim_feed', 'unique', 'transaction_id', count(*) - count(DISTINCT transaction_id)
    FROM claim_feed WHERE transaction_id != ''
    UNION ALL SELECT 'claim_feed', 'row_count', '*', (count(*) < 9000)::INT FROM claim_feed
    UNION ALL SELECT 'agents', 'format', 'agent_id', count(*) FILTER (agent_id NOT ILIKE 'agent%') FROM agents
    UNION ALL SELECT 'agents', 'format', 'state', count(*) FILTER (length(state) != 2) FROM agents
    UNION ALL SELECT 'agents', 'row_count', '*', (count(*) < 1080)::INT FROM agents
    UNION ALL
    SELECT 'service_vendors', 'format', 'vendor_id', count(*) FILTER (vendor_id NOT ILIKE 'vndr%') FROM service_vendors
    UNION ALL SELECT 'service_vendors', 'format', 'state', count(*) FILTER (length(state) != 2) FROM service_vendors
    UNION ALL SELECT 'service_vendors', 'row_count', '*', (count(*) < 540)::INT FROM service_vendors
    UNION ALL SELECT 'agents', 'unique', 'agent_id', count(agent_id) - count(DISTINCT agent_id) FROM agents
    UNION ALL SELECT 'agents', 'required', 'agent_id', count(*) - count(agent_id) FROM agents
    UNION ALL SELECT 'agents', 'required', 'agent_name', count(*) - count(agent_name) FROM agents
    UNION ALL SELECT 'agents', 'required', 'date_of_joining', count(*) - count(date_of_joining) FROM agents
    UNION ALL
    SELECT 'service_vendors', 'unique', 'vendor_id', count(vendor_id) - count(DISTINCT vendor_id) FROM service_vendors
    UNION ALL SELECT 'service_vendors', 'required', 'vendor_id', count(*) - count(vendor_id) FROM service_vendors
    UNION ALL SELECT 'service_vendors', 'required', 'vendor_name', count(*) - count(vendor_name) FROM service_vendors
)
SELECT table_name, check_name, column_name,
    CASE WHEN check_name IN ('date_order', 'row_count') THEN 'warning' ELSE 'error' END AS severity,
    violations,
    severity = 'error' AND violations > 0 AS blocks_publish
FROM counts
