SELECT * EXCLUDE (
        address_line1, address_line2, ssn, routing_number, acct_number,
        days_to_process, claim_to_premium_ratio, proxy_label
    ) REPLACE (
        coalesce(city, 'Unknown') AS city,
        coalesce(incident_city, 'Unknown') AS incident_city,
        coalesce(age, median(age) OVER ()) AS age,
        coalesce(tenure, median(tenure) OVER ()) AS tenure,
        coalesce(no_of_family_members, median(no_of_family_members) OVER ()) AS no_of_family_members,
        coalesce(any_injury, median(any_injury) OVER ()) AS any_injury,
        coalesce(police_report_available, median(police_report_available) OVER ()) AS police_report_available,
        coalesce(incident_hour_of_the_day, median(incident_hour_of_the_day) OVER ()) AS incident_hour_of_the_day
    ),
    ${joined_address} AS address,
    days_to_process,
    claim_to_premium_ratio,
    count(*) OVER (PARTITION BY customer_id) AS customer_claim_frequency
FROM ${measured_claims}
