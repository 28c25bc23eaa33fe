-- Each transaction with the way from its customer's previous one.
SELECT
    *,
    CASE WHEN isfinite(lat) AND isfinite(lon) AND isfinite(from_lat) AND isfinite(from_lon)
        THEN 12742 * asin(sqrt(least(1, greatest(0,
            sin(radians(lat - from_lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(from_lat)) * sin(radians(lon - from_lon) / 2) ** 2))))
        ELSE 0
    END AS km,
    round(km, 2) AS geo_distance,
    CASE WHEN hours > 0 THEN round(km / hours, 2) ELSE 0 END AS geo_speed
FROM (
    SELECT
        *,
        lag(lat) OVER trail AS from_lat,
        lag(lon) OVER trail AS from_lon,
        (epoch_us(event_time) - epoch_us(lag(event_time) OVER trail)) / 3.6e9 AS hours
    FROM transactions
    WINDOW trail AS (PARTITION BY customer_id ORDER BY event_time, txn_id)
)
