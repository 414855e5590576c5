SELECT count(*) AS agent_count, avg(rate) AS mean_rate, stddev_samp(rate) AS std_rate,
    min(rate) AS min_rate, max(rate) AS max_rate
FROM (SELECT avg((claim_status = 'A')::INT) AS rate FROM insurance_claims GROUP BY agent_id)
