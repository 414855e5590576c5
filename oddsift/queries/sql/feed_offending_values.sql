SELECT check_name, column_name, value AS offending_value, count(*) AS row_count, min(feed_id) AS first_feed_id
FROM ${feed_checks}
WHERE offends AND value IS NOT NULL AND check_name IN ('domain', 'foreign_key')
GROUP BY ALL
UNION ALL
SELECT 'unique', 'transaction_id', transaction_id, count(*), min(feed_id)
FROM claim_feed
WHERE transaction_id != ''
GROUP BY transaction_id
HAVING count(*) > 1
