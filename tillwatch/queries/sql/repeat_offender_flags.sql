SELECT
    txn_id,
    customer_id,
    count(*) FILTER (is_alert) OVER earlier AS prior_alerts,
    max(event_time) FILTER (is_alert) OVER earlier AS last_alert_time,
    prior_alerts >= 3 AS repeat_offender
FROM scored
WINDOW earlier AS (
    PARTITION BY customer_id ORDER BY epoch_us(event_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
