-- Legitimate and fraudulent transactions by UTC hour in the last 365 days.
-- The hour is counted from the epoch because hour() would follow the session's time zone.
SELECT
    int(pmod(unix_seconds(event_time), 86400) div 3600) AS hour_of_day,
    count_if(NOT is_fraud) AS legitimate,
    count_if(is_fraud) AS fraudulent
FROM silver_transactions
WHERE event_date >= date_sub(:report_date, 365)
GROUP BY hour_of_day
ORDER BY hour_of_day
