WITH feature_values AS (
    UNPIVOT (
        SELECT
            event_time >= TIMESTAMPTZ '2026-02-16 00:00:00+00' AS recent,
            COLUMNS(* EXCLUDE (txn_id, customer_id, event_time))::DOUBLE
        FROM features
    )
    ON COLUMNS(* EXCLUDE (recent)) INTO NAME feature_name VALUE feature_value
),
cuts AS (
    SELECT
        feature_name,
        count(*) FILTER (NOT recent) AS baseline_rows,
        count(*) FILTER (recent) AS recent_rows,
        list(feature_value ORDER BY feature_value) FILTER (NOT recent) AS ascending
    FROM unnest([
        'log_amount', 'vel_customer_5m', 'sum_customer_60m', 'z_amount_customer', 'geo_distance', 'geo_speed',
        'merchant_fraud_rate', 'new_device', 'odd_hour'
    ]) AS names (feature_name)
    LEFT JOIN feature_values USING (feature_name)
    GROUP BY feature_name
),
points AS (
    SELECT
        * EXCLUDE (ascending),
        list_distinct([ascending[(k * baseline_rows + 9) // 10] FOR k IN range(1, 10)]) AS cut_points,
        (len(cut_points) + 1)::INT AS bins
    FROM cuts
),
shares AS (
    SELECT
        feature_name, baseline_rows, recent_rows, bins,
        (count(*) FILTER (NOT recent) + 0.5)::DOUBLE / (baseline_rows + 0.5 * bins) AS was,
        (count(*) FILTER (recent) + 0.5)::DOUBLE / (recent_rows + 0.5 * bins) AS is_now
    FROM (SELECT *, unnest(range(bins)) AS bin FROM points)
    LEFT JOIN (
        SELECT feature_name, recent, len([point FOR point IN cut_points IF point < feature_value]) AS bin
        FROM feature_values JOIN points USING (feature_name)
    ) USING (feature_name, bin)
    GROUP BY feature_name, baseline_rows, recent_rows, bins, bin
)
SELECT
    feature_name, baseline_rows, recent_rows, bins,
    CASE WHEN least(baseline_rows, recent_rows) > 0 THEN sum((is_now - was) * ln(is_now / was)) END AS psi
FROM shares
GROUP BY feature_name, baseline_rows, recent_rows, bins
