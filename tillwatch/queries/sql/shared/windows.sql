SELECT
    customer_id,
    to_timestamp((epoch_us(event_time) // 60000000 - back) * 60) AS window_start,
    to_timestamp((epoch_us(event_time) // 60000000 - back + 5) * 60) AS window_end,
    count(*) AS vel_customer_5m,
    sum(amount)::DECIMAL(22, 2) AS sum_customer_5m,
    avg(amount) AS mean_amount_5m,
    stddev_samp(amount) AS std_amount_5m
FROM (SELECT *, unnest(range(5)) AS back FROM card_transactions)
GROUP BY ALL
