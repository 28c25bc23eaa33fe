SELECT
    card_hash,
    min(event_time) AS first_fraud_time,
    first_alert_time,
    epoch_ms(first_alert_time - first_fraud_time) AS delay_ms,
    count(*) AS frauds,
    sum(amount)::DECIMAL(22, 2) AS fraud_amount,
    count(*) FILTER (event_time > first_alert_time) AS preventable_frauds,
    coalesce(sum(amount) FILTER (event_time > first_alert_time), 0)::DECIMAL(22, 2) AS preventable_amount
FROM (
    SELECT *, min(event_time) FILTER (is_alert) OVER (PARTITION BY card_hash) AS first_alert_time
    FROM scored
    WHERE is_fraud
)
GROUP BY card_hash, first_alert_time
