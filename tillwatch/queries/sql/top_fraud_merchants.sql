SELECT merchant_id, merchant_name, count(*) AS fraud_transactions, sum(amount)::DECIMAL(22, 2) AS fraud_amount_total
FROM transactions JOIN merchants USING (merchant_id)
WHERE is_fraud
GROUP BY ALL
ORDER BY fraud_amount_total DESC, merchant_id
LIMIT 10
