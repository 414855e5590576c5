WITH cells AS (
    SELECT column_name, value, median(value) OVER (PARTITION BY column_name) AS fill_value
    FROM (
        SELECT COLUMNS([
            'premium_amount', 'claim_amount', 'age', 'tenure', 'no_of_family_members',
            'any_injury', 'police_report_available', 'incident_hour_of_the_day'
        ])::DOUBLE
        FROM insurance_claims
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(value) AS present_count, count(*) - count(value) AS missing_count, fill_value,
    avg(value) AS mean_before, avg(coalesce(value, fill_value)) AS mean_after
FROM cells
GROUP BY ALL
