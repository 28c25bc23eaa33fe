SELECT sha256(txn_id) AS alert_id, txn_id, customer_id, event_time AS alert_time,
    score::DOUBLE AS probability, risk_level
FROM scored
WHERE is_alert
