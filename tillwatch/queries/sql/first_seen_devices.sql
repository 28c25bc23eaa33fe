SELECT
    customer_id,
    device_id,
    txn_id AS first_txn_id,
    event_time AS first_time,
    is_fraud AS first_was_fraud,
    uses,
    row_number() OVER (PARTITION BY customer_id ORDER BY event_time, txn_id) AS device_no,
    count(*) OVER (PARTITION BY device_id) AS device_customers,
    contains(device_id, 'NUEVO') AS marked_new
FROM (
    SELECT *, count(*) OVER (PARTITION BY customer_id, device_id) AS uses
    FROM transactions
    WHERE device_id <> ''
    QUALIFY row_number() OVER (PARTITION BY customer_id, device_id ORDER BY event_time, txn_id) = 1
)
