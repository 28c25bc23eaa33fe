SELECT
    model_version,
    least(floor(score * 10), 9)::INT AS band,
    count(*) AS scored,
    count(*) FILTER (is_fraud) AS frauds,
    avg(score) AS mean_score,
    avg(is_fraud::INT) AS fraud_share,
    avg((score::DOUBLE - is_fraud::INT) ** 2) AS brier
FROM transactions JOIN replies USING (txn_id)
WHERE version_reply_no = 1
GROUP BY ALL
