SELECT
    txn_id,
    customer_id,
    event_time,
    amount,
    count(*) OVER earlier AS prior_transactions,
    avg(amount) OVER earlier AS prior_mean,
    amount / nullif(prior_mean, 0) AS ratio,
    is_fraud
FROM transactions
WINDOW earlier AS (
    PARTITION BY customer_id ORDER BY epoch_us(event_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY prior_transactions >= 3 AND prior_mean > 0 AND amount * prior_transactions >= 8 * sum(amount) OVER earlier
