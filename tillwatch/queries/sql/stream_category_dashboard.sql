SELECT
    event_date,
    category_mcc,
    count(*) AS transactions,
    sum(amount)::DECIMAL(22, 2) AS amount_total,
    count(*) FILTER (is_fraud) AS fraud_transactions,
    coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(22, 2) AS fraud_amount
FROM transactions LEFT JOIN merchants USING (merchant_id)
GROUP BY ALL
