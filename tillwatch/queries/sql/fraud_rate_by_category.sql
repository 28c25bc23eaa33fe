SELECT
    category_mcc,
    count(*) AS total_transactions,
    count(*) FILTER (is_fraud) AS total_fraud,
    ((200000 * total_fraud // total_transactions + 1) // 2) / 1000 AS fraud_rate_pct
FROM transactions JOIN merchants USING (merchant_id)
WHERE event_date >= DATE '2025-03-01'
GROUP BY category_mcc
ORDER BY fraud_rate_pct DESC, category_mcc NULLS LAST
