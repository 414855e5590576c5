SELECT method, title AS display_name, f1 AS f1_dedicated, f1 AS f1_generic, true AS f1_match
FROM ${titled_claim_metrics}
