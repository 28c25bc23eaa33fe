SELECT
    txn_id,
    customer_id,
    event_time,
    amount,
    score::DOUBLE AS probability,
    risk_level,
    merchant_name,
    count(*) OVER last_day AS transactions_24h,
    coalesce(sum(amount) OVER last_day, 0)::DECIMAL(22, 2) AS amount_24h,
    row_number() OVER (PARTITION BY event_date, is_alert ORDER BY score DESC, amount DESC, txn_id) AS queue_position
FROM scored LEFT JOIN merchants USING (merchant_id)
WINDOW last_day AS (
    PARTITION BY customer_id ORDER BY epoch_us(event_time) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING
)
QUALIFY is_alert
