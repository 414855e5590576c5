-- One row per feed record and check that applies to a single record.
WITH feed AS MATERIALIZED ${feed_typed_load},
cells AS (
    SELECT * FROM (SELECT feed_id, COLUMNS(* EXCLUDE (feed_id))::TEXT FROM feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (feed_id))))
), domains (column_name, allowed) AS (
    VALUES
        ('insurance_type', ['Property', 'Mobile', 'Health', 'Life', 'Travel', 'Motor']),
        ('marital_status', ['Y', 'N']),
        ('employment_status', ['Y', 'N']),
        ('risk_segmentation', ['L', 'M', 'H']),
        ('house_type', ['Own', 'Rent', 'Mortgage']),
        ('social_class', ['LI', 'MI', 'HI']),
        ('customer_education_level', ['High School', 'College', 'Bachelor', 'Masters', 'MD', 'PhD', 'NA']),
        ('claim_status', ['A', 'D']),
        ('incident_severity', ['Total Loss', 'Major Loss', 'Minor Loss']),
        ('authority_contacted', ['Police', 'Ambulance', 'Other', 'None']),
        ('any_injury', ['0', '1']),
        ('police_report_available', ['0', '1'])
)
SELECT *, 'required' AS check_name, value IS NULL AS offends FROM cells
WHERE column_name IN (
    'transaction_id', 'txn_date_time', 'customer_id', 'policy_number', 'policy_eff_dt', 'loss_dt', 'report_dt',
    'insurance_type', 'premium_amount', 'claim_amount', 'claim_status', 'agent_id'
)
UNION ALL
SELECT *, 'range', try_cast(value AS DOUBLE) < 0 FROM cells
WHERE column_name IN ('premium_amount', 'claim_amount', 'age', 'tenure', 'no_of_family_members')
UNION ALL
SELECT *, 'range', try_cast(value AS INT) NOT BETWEEN 0 AND 23 FROM cells WHERE column_name = 'incident_hour_of_the_day'
UNION ALL
SELECT cells.*, 'domain', NOT list_contains(allowed, value) FROM cells JOIN domains USING (column_name)
UNION ALL
SELECT *, 'format', NOT regexp_matches(value, '^[Tt][Xx][Nn]') FROM cells WHERE column_name = 'transaction_id'
UNION ALL
SELECT *, 'format', length(value) != 2 FROM cells WHERE column_name IN ('state', 'incident_state')
UNION ALL
SELECT *, 'foreign_key', NOT EXISTS (FROM agents WHERE agent_id = value) FROM cells WHERE column_name = 'agent_id'
UNION ALL
SELECT *, 'foreign_key', value IS NOT NULL AND NOT EXISTS (FROM service_vendors WHERE vendor_id = value) FROM cells
WHERE column_name = 'vendor_id'
UNION ALL
SELECT feed_id, 'report_dt', report_dt::TEXT, 'date_order', report_dt < loss_dt FROM feed
