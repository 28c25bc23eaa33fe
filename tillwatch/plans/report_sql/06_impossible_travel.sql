-- Transactions that the customer could reach from their previous one only at more than 900 km/h.
-- A sort samples its input first. The hint sets the few matches aside, so the features are read once.
SELECT /*+ REBALANCE(txn_id) */ customer_id, txn_id, event_time, geo_distance, geo_speed
FROM gold_features
WHERE geo_speed > 900
ORDER BY geo_speed DESC, txn_id
