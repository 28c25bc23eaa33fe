SELECT txn_id, customer_id, event_time, scored_at, score::DOUBLE AS probability, risk_level
FROM transactions JOIN replies USING (txn_id)
WHERE scored_at BETWEEN arrived_at AND arrived_at + INTERVAL 10 MINUTES
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reply_no) = 1 AND risk_level IS NOT NULL
