SELECT txn_id, event_time, customer_id, merchant_id, channel, amount, is_fraud, event_date FROM transactions
