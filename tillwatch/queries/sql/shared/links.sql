SELECT customer_id, 'card' AS kind, card_hash AS token FROM transactions WHERE card_hash <> ''
UNION
SELECT customer_id, 'device', device_id FROM transactions WHERE device_id <> ''
