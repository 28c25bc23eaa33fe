SELECT
    txn_id,
    customer_id,
    event_time,
    round(ln(amount::DOUBLE + 1), 4) AS log_amount,
    count(*) OVER (by_time RANGE 300000000 PRECEDING) AS vel_customer_5m,
    try_cast(sum(amount) OVER (by_time RANGE 3600000000 PRECEDING) AS DECIMAL(12, 2)) AS sum_customer_60m,
    coalesce(round((amount - avg(amount) OVER customer) / (stddev_samp(amount) OVER customer + 0.001), 4), 0)
        AS z_amount_customer,
    geo_distance,
    geo_speed,
    ((20000 * sum(is_fraud::INT) OVER merchant // count(*) OVER merchant + 1) // 2) / 10000 AS merchant_fraud_rate,
    coalesce(contains(device_id, 'NUEVO'), false)::INT AS new_device,
    (hour(event_time AT TIME ZONE 'UTC') <= 5)::INT AS odd_hour
FROM legs
WINDOW
    customer AS (PARTITION BY customer_id),
    by_time AS (PARTITION BY customer_id ORDER BY epoch_us(event_time)),
    merchant AS (PARTITION BY merchant_id)
