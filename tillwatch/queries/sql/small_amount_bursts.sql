SELECT
    customer_id,
    min(event_time) AS first_time,
    max(event_time) AS last_time,
    count(*) AS transactions,
    count(DISTINCT merchant_id) AS merchants,
    sum(amount)::DECIMAL(22, 2) AS amount_total,
    count(*) FILTER (is_fraud) AS frauds
FROM (
    SELECT *, count(*) FILTER (pause > 300000000) OVER (PARTITION BY customer_id ORDER BY event_time, txn_id) AS burst
    FROM (
        SELECT
            *,
            epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time, txn_id))
                AS pause
        FROM transactions
        WHERE amount BETWEEN 1 AND 8
    )
)
GROUP BY customer_id, burst
HAVING count(*) >= 3
