SELECT *, ((20000 * frauds_30d // transactions_30d + 1) // 2) / 10000 AS fraud_rate_30d
FROM (
    SELECT
        merchant_id,
        event_date,
        count(*) AS transactions,
        count(*) FILTER (is_fraud) AS frauds,
        (sum(count(*)) OVER thirty_days)::BIGINT AS transactions_30d,
        (sum(count(*) FILTER (is_fraud)) OVER thirty_days)::BIGINT AS frauds_30d
    FROM transactions
    GROUP BY merchant_id, event_date
    WINDOW thirty_days AS (PARTITION BY merchant_id ORDER BY event_date RANGE INTERVAL 29 DAYS PRECEDING)
)
