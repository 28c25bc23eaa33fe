SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS event_date
FROM card_transactions
WHERE amount >= 0
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrived_at, record_id) = 1
