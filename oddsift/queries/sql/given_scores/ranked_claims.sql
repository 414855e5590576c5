SELECT *, row_number() OVER (ORDER BY ensemble_score DESC, transaction_id) AS rank, rank <= 100 AS is_top_100_anomaly
FROM ${claims_import} JOIN claims_scoring USING (transaction_id)
