WITH versions AS (
    SELECT * EXCLUDE (received_at, failed_columns) FROM ${feed_typed_load}
    WHERE feed_id IN (SELECT feed_id FROM ${feed_quarantine} WHERE outcome = 'accepted')
    UNION ALL BY NAME
    SELECT * FROM insurance_claims
)
SELECT * EXCLUDE (feed_id), CASE
        WHEN feed_id IS NULL THEN 'kept'
        WHEN count(*) OVER (PARTITION BY transaction_id) = 1 THEN 'inserted'
        ELSE 'updated'
    END AS merge_action, feed_id
FROM versions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY txn_date_time DESC, feed_id NULLS LAST) = 1
