WITH cells AS (
    SELECT feed_id, name, trim(cell, ' ') AS cell
    FROM claim_feed UNPIVOT (cell FOR name IN (
        txn_date_time, policy_eff_dt, loss_dt, report_dt, premium_amount, claim_amount,
        age, tenure, no_of_family_members, any_injury, police_report_available, incident_hour_of_the_day
    ))
    WHERE cell != ''
), parsed AS (
    SELECT feed_id, name, CASE
        WHEN name = 'txn_date_time' THEN
            CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND cell NOT LIKE '0000%'
                THEN try_strptime(cell, '%Y-%m-%d %H:%M:%S')::TEXT END
        WHEN ends_with(name, '_dt') THEN
            CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}') AND cell NOT LIKE '%0000%'
                THEN coalesce(try_strptime(cell, '%Y-%m-%d'), try_strptime(cell, '%m/%d/%Y'))::DATE::TEXT END
        WHEN ends_with(name, '_amount') THEN
            CASE WHEN regexp_full_match(cell, '[+-]?\d+(\.\d+)?') THEN try_cast(cell AS DECIMAL(12, 2))::TEXT END
        WHEN regexp_full_match(cell, '[+-]?\d+(\.0+)?') THEN try_cast(cell AS INT)::TEXT
    END AS value
    FROM cells
), records AS (
    SELECT feed_id, map(list(name ORDER BY name), list(value ORDER BY name)) AS typed,
        string_agg(name, ',' ORDER BY name) FILTER (value IS NULL) AS failed
    FROM parsed
    GROUP BY feed_id
), texts AS (
    SELECT feed_id, received_at, nullif(COLUMNS(* EXCLUDE (feed_id, received_at)), '') FROM claim_feed
)
SELECT texts.* REPLACE (
        typed['txn_date_time']::TIMESTAMP AS txn_date_time,
        typed['policy_eff_dt']::DATE AS policy_eff_dt,
        typed['loss_dt']::DATE AS loss_dt,
        typed['report_dt']::DATE AS report_dt,
        typed['premium_amount']::DECIMAL(12, 2) AS premium_amount,
        typed['claim_amount']::DECIMAL(12, 2) AS claim_amount,
        typed['age']::INT AS age,
        typed['tenure']::INT AS tenure,
        typed['no_of_family_members']::INT AS no_of_family_members,
        typed['any_injury']::INT AS any_injury,
        typed['police_report_available']::INT AS police_report_available,
        typed['incident_hour_of_the_day']::INT AS incident_hour_of_the_day
    ),
    coalesce(failed, '') AS failed_columns
FROM texts LEFT JOIN records USING (feed_id)
