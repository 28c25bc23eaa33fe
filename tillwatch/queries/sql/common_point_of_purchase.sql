SELECT
    merchant_id,
    count(DISTINCT card_hash) AS cards,
    count(DISTINCT card_hash) FILTER (event_time < breach AND event_time >= breach - INTERVAL 720 HOURS)
        AS exposed_cards,
    exposed_cards / cards AS exposed_share
FROM (SELECT *, min(event_time) FILTER (is_fraud) OVER (PARTITION BY card_hash) AS breach FROM transactions)
WHERE NOT is_fraud
GROUP BY merchant_id
HAVING exposed_cards >= 3
