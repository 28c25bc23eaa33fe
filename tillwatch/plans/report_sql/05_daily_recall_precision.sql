-- The alerts' recall and precision day by day; null on a day without frauds or without alerts.
WITH days AS (
    SELECT *, true_positives + false_negatives AS frauds, true_positives + false_positives AS alerts
    FROM gold_model_indicators
)
SELECT
    * EXCEPT (frauds, alerts),
    double(round(try_divide(true_positives * 100BD, frauds), 2)) AS recall_pct,
    double(round(try_divide(true_positives * 100BD, alerts), 2)) AS precision_pct
FROM days
ORDER BY event_date DESC
