SELECT
    card_hash,
    txn_id,
    origin.txn_id AS previous_txn_id,
    12742 * asin(sqrt(least(1, greatest(0,
        sin(radians(lat - origin.lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(origin.lat)) * sin(radians(lon - origin.lon) / 2) ** 2)))) AS distance_km,
    (epoch_us(event_time) - epoch_us(origin.event_time)) // 1000 AS elapsed_ms,
    distance_km / (nullif(elapsed_ms, 0) / 3.6e6) AS speed_kmh
FROM (
    SELECT *, lag(t) OVER (PARTITION BY card_hash ORDER BY event_time, txn_id) AS origin
    FROM transactions t
    WHERE isfinite(lat) AND isfinite(lon) AND (lat <> 0 OR lon <> 0)
)
WHERE origin.txn_id IS NOT NULL AND distance_km >= 100 AND (elapsed_ms = 0 OR speed_kmh > 900)
