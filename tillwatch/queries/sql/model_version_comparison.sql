SELECT
    coalesce(v1.risk_level, 'NONE') AS v1_level,
    coalesce(v2.risk_level, 'NONE') AS v2_level,
    count(*) AS transactions,
    count(*) FILTER (is_fraud) AS frauds,
    coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS fraud_amount,
    count(*) FILTER (v2.score > v1.score) AS higher_in_v2
FROM transactions t
JOIN replies v1 ON v1.txn_id = t.txn_id AND v1.model_version = 'v1' AND v1.version_reply_no = 1
JOIN replies v2 ON v2.txn_id = t.txn_id AND v2.model_version = 'v2' AND v2.version_reply_no = 1
GROUP BY ALL
