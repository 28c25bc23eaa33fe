SELECT
    record_id,
    txn_id,
    CASE WHEN amount < 0 THEN 'negative_amount' WHEN differences = '' THEN 'repeat' ELSE 'conflict' END AS reason,
    kept_record_id,
    CASE WHEN reason = 'conflict' THEN differences END AS differing_fields
FROM (
    SELECT
        sent.*,
        kept.record_id AS kept_record_id,
        concat_ws(
            ',',
            CASE WHEN sent.event_time <> kept.event_time THEN 'event_time' END,
            CASE WHEN sent.customer_id <> kept.customer_id THEN 'customer_id' END,
            CASE WHEN sent.merchant_id <> kept.merchant_id THEN 'merchant_id' END,
            CASE WHEN sent.channel <> kept.channel THEN 'channel' END,
            CASE WHEN sent.amount <> kept.amount THEN 'amount' END,
            CASE WHEN sent.is_fraud <> kept.is_fraud THEN 'is_fraud' END
        ) AS differences
    FROM card_transactions sent LEFT JOIN transactions kept ON kept.txn_id = sent.txn_id
    WHERE sent.record_id IS DISTINCT FROM kept.record_id
)
