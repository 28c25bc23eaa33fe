SELECT f.* REPLACE (
    coalesce(round((amount - avg(amount) OVER customer) / (stddev_samp(amount) OVER customer + 0.001), 4), 0)
        AS z_amount_customer,
    coalesce(((20000 * sum(is_fraud::INT) OVER merchant // nullif(count(*) OVER merchant, 0) + 1) // 2) / 10000, 0)
        AS merchant_fraud_rate
)
FROM features f JOIN (SELECT txn_id, merchant_id, amount, is_fraud FROM transactions) t ON t.txn_id = f.txn_id
WINDOW
    customer AS (
        PARTITION BY customer_id ORDER BY epoch_us(event_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    merchant AS (
        PARTITION BY merchant_id ORDER BY epoch_us(event_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
