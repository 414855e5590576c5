SELECT transaction_id, account_id, txn_datetime, txn_count_last_1h FROM ${payment_features}
