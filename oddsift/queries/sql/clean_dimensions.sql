SELECT 'agent' AS party_type, agent_id AS party_id, agent_name AS party_name, date_of_joining,
    ${joined_address} AS address, coalesce(city, 'Unknown') AS city, state, postal_code
FROM agents
UNION ALL
SELECT 'vendor', vendor_id, vendor_name, NULL, ${joined_address}, coalesce(city, 'Unknown'), state, postal_code
FROM service_vendors
