SELECT t.*, r.score, r.risk_level, r.risk_level IS NOT NULL AS is_alert
FROM transactions t
LEFT JOIN replies r ON r.txn_id = t.txn_id AND r.reply_no = 1
