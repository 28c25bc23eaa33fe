SELECT record_id, txn_id, customer_id, event_time, previous_txn_id,
    round(km, 2) AS geo_distance, round(km / hours, 2) AS geo_speed
FROM (
    SELECT
        *,
        anchor.txn_id AS previous_txn_id,
        12742 * asin(sqrt(least(1, greatest(0,
            sin(radians(lat - anchor.lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(anchor.lat)) * sin(radians(lon - anchor.lon) / 2) ** 2)))) AS km,
        (epoch_us(event_time) - epoch_us(anchor.event_time)) / 3.6e9 AS hours
    FROM (
        SELECT *, lag(anchors) OVER (PARTITION BY customer_id ORDER BY event_time) AS anchor
        FROM (
            SELECT *
            FROM card_transactions
            WHERE isfinite(lat) AND isfinite(lon) AND (lat <> 0 OR lon <> 0)
            QUALIFY (event_time <= max(event_time) OVER (
                PARTITION BY customer_id ORDER BY arrived_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            )) IS NOT TRUE
        ) anchors
    )
)
WHERE geo_speed > 900
