SELECT transaction_id, loss_dt - policy_eff_dt AS days_since_policy_start, days_to_process,
    days_since_policy_start <= 30 AS early_loss,
    days_to_process > q[2] + 1.5 * (q[2] - q[1]) AS delayed_report,
    coalesce(incident_hour_of_the_day BETWEEN 0 AND 4, false) AS late_night,
    early_loss::INT + delayed_report::INT + late_night::INT AS signal_count
FROM (
    SELECT *, quantile_cont(days_to_process, [0.25, 0.75]) OVER (PARTITION BY insurance_type) AS q
    FROM ${measured_claims}
)
WHERE signal_count > 0
