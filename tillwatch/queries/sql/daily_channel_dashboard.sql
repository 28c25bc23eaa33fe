SELECT
    event_date,
    channel,
    count(*) AS transactions,
    count(DISTINCT customer_id) AS customers,
    sum(amount)::DECIMAL(22, 2) AS amount_total,
    count(*) FILTER (is_fraud) AS fraud_transactions,
    coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS fraud_amount,
    fraud_amount::DOUBLE / nullif(amount_total, 0)::DOUBLE AS fraud_amount_share
FROM transactions
GROUP BY event_date, ROLLUP (channel)
