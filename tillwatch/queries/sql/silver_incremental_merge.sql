SELECT
    txn_id, event_time, customer_id, merchant_id, channel, amount, is_fraud, event_date,
    CASE
        WHEN arrived_at < TIMESTAMPTZ '2026-02-16 00:00:00+00' THEN 1
        WHEN arrived_at < TIMESTAMPTZ '2026-02-23 00:00:00+00' THEN 2
        ELSE 3
    END AS load_no
FROM transactions
