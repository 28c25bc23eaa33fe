SELECT
    (SELECT count(*) FROM transactions) AS feature_rows,
    (SELECT count(*) FROM scored WHERE is_alert) AS alert_rows,
    30::BIGINT AS indicator_rows,
    (SELECT count(*) FROM legs WHERE geo_speed > 900) AS impossible_travel_rows,
    (SELECT count(*) FROM (SELECT customer_id FROM scored WHERE is_alert GROUP BY ALL HAVING count(*) >= 3))
        AS customers_with_3_alerts
