SELECT
    txn_id,
    customer_id,
    event_time,
    count(*) OVER (by_time RANGE 300000000 PRECEDING) - count(*) OVER later_ties AS vel_customer_5m,
    try_cast(
        sum(amount) OVER (by_time RANGE 3600000000 PRECEDING) - coalesce(sum(amount) OVER later_ties, 0)
        AS DECIMAL(12, 2)
    ) AS sum_customer_60m,
    geo_distance,
    geo_speed
FROM legs
WINDOW
    by_time AS (PARTITION BY customer_id ORDER BY epoch_us(event_time)),
    later_ties AS (
        PARTITION BY customer_id, event_time ORDER BY txn_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
