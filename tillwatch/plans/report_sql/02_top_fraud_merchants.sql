-- The ten listed merchants with the greatest total amount of fraud, of any date.
WITH per_merchant AS (
    SELECT merchant_id, count(*) AS fraud_transactions, sum(amount) AS fraud_amount_total
    FROM silver_transactions
    WHERE is_fraud
    GROUP BY merchant_id
)
SELECT merchant_id, merchant_name, fraud_transactions, fraud_amount_total
FROM per_merchant JOIN silver_merchants USING (merchant_id)
ORDER BY fraud_amount_total DESC, merchant_id
LIMIT 10
