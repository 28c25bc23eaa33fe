SELECT *
FROM (
    SELECT
        customer_id,
        count(*) AS transactions,
        count(DISTINCT card_hash) AS cards,
        avg(amount) AS mean_amount,
        stddev_samp(amount) AS std_amount,
        max(event_time) AS last_event_time
    FROM transactions
    GROUP BY customer_id
)
LEFT JOIN (
    SELECT DISTINCT ON (customer_id) customer_id, device_id AS usual_device
    FROM transactions
    WHERE device_id <> ''
    GROUP BY customer_id, device_id
    ORDER BY count(*) DESC, device_id
) USING (customer_id)
LEFT JOIN (
    SELECT DISTINCT ON (customer_id) customer_id, lat AS last_lat, lon AS last_lon
    FROM transactions
    WHERE isfinite(lat) AND isfinite(lon)
    ORDER BY event_time DESC, txn_id DESC
) USING (customer_id)
