SELECT customer_id, txn_id, event_time, geo_distance, geo_speed
FROM legs
WHERE geo_speed > 900
ORDER BY geo_speed DESC, txn_id
