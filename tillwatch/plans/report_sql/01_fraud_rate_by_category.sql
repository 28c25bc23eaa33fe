-- The fraud rate of each merchant category in the last 365 days. Unlisted merchants drop out.
-- Merchants are summed up first, so the join sees each of them once, however busy it is.
WITH per_merchant AS (
    SELECT merchant_id, count(*) AS transactions, count_if(is_fraud) AS frauds
    FROM silver_transactions
    WHERE event_date >= date_sub(:report_date, 365)
    GROUP BY merchant_id
),
per_category AS (
    SELECT category_mcc, sum(transactions) AS total_transactions, sum(frauds) AS total_fraud
    FROM per_merchant JOIN silver_merchants USING (merchant_id)
    GROUP BY category_mcc
)
SELECT *, double(round(total_fraud * 100BD / total_transactions, 3)) AS fraud_rate_pct
FROM per_category
ORDER BY fraud_rate_pct DESC, category_mcc NULLS LAST
