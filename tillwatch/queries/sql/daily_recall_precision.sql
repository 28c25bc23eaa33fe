SELECT
    event_date,
    count(*) FILTER (is_fraud AND is_alert) AS true_positives,
    count(*) FILTER (NOT is_fraud AND is_alert) AS false_positives,
    count(*) FILTER (is_fraud AND NOT is_alert) AS false_negatives,
    ((20000 * true_positives // nullif(true_positives + false_negatives, 0) + 1) // 2) / 100 AS recall_pct,
    ((20000 * true_positives // nullif(true_positives + false_positives, 0) + 1) // 2) / 100 AS precision_pct
FROM (SELECT DATE '2026-03-01' - unnest(range(30))::INT AS event_date)
LEFT JOIN scored USING (event_date)
GROUP BY event_date
ORDER BY event_date DESC
