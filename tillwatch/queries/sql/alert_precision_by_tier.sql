SELECT
    date_trunc('week', event_date)::DATE AS week_start,
    risk_level,
    count(*) AS alerts,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (is_fraud) AS confirmed,
    sum(amount)::DECIMAL(22, 2) AS alerted_amount,
    ((20000 * confirmed // alerts + 1) // 2) / 100 AS precision_pct
FROM scored
WHERE is_alert
GROUP BY week_start, risk_level
