SELECT
    hour(event_time AT TIME ZONE 'UTC')::INT AS hour_of_day,
    count(*) FILTER (NOT is_fraud) AS legitimate,
    count(*) FILTER (is_fraud) AS fraudulent
FROM transactions
WHERE event_date >= DATE '2025-03-01'
GROUP BY ALL
ORDER BY hour_of_day
