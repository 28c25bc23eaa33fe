SELECT txn_id, customer_id, event_time,
    len(span) AS alerts_7d, list_avg(span) AS mean_risk, list_max(span)::DOUBLE AS max_risk
FROM (
    SELECT *, list_concat(list(score) OVER earlier, list(score) OVER ties_so_far) AS span
    FROM scored
    WHERE is_alert
    WINDOW
        earlier AS (
            PARTITION BY customer_id ORDER BY epoch_us(event_time) RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING
        ),
        ties_so_far AS (PARTITION BY customer_id, event_time ORDER BY txn_id)
)
WHERE alerts_7d >= 3
