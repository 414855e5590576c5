WITH offences AS (
    SELECT feed_id, string_agg(reason, ';' ORDER BY reason) AS listed
    FROM (SELECT *, check_name || ':' || column_name AS reason FROM ${feed_checks})
    WHERE offends AND check_name != 'date_order'
    GROUP BY feed_id
)
SELECT feed_id, transaction_id,
    CASE
        WHEN listed IS NOT NULL THEN 'rejected'
        WHEN row_number() OVER (PARTITION BY transaction_id, listed ORDER BY txn_date_time DESC, feed_id DESC) = 1
            THEN 'accepted'
        ELSE 'superseded'
    END AS outcome,
    coalesce(listed, '') AS reasons,
    coalesce(report_dt < loss_dt, false) AS reported_before_loss
FROM ${feed_typed_load} LEFT JOIN offences USING (feed_id)
