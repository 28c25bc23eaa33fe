SELECT
    (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
    channel,
    count(*) AS arrivals,
    count(*) FILTER (lag_us > 0) AS out_of_order,
    count(*) FILTER (lag_us > 600000000) AS late_rows,
    count(*) FILTER (lag_us > 600000000 AND is_fraud) AS late_frauds,
    max(lag_us) // 1000 AS max_lag_ms
FROM (
    SELECT *, greatest(0, epoch_us(max(event_time) OVER earlier) - epoch_us(event_time)) AS lag_us
    FROM card_transactions
    WINDOW earlier AS (ORDER BY arrived_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY ALL
