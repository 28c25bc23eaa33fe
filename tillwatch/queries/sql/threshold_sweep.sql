SELECT
    threshold_pct::INT AS threshold_pct,
    count(*) FILTER (is_fraud AND score * 100 >= threshold_pct) AS true_positives,
    count(*) FILTER (NOT is_fraud AND score * 100 >= threshold_pct) AS false_positives,
    count(*) FILTER (is_fraud AND score * 100 < threshold_pct) AS false_negatives,
    count(*) FILTER (NOT is_fraud AND score * 100 < threshold_pct) AS true_negatives,
    coalesce(sum(amount) FILTER (is_fraud AND score * 100 >= threshold_pct), 0)::DECIMAL(22, 2) AS caught_amount,
    ((20000 * true_positives // nullif(true_positives + false_negatives, 0) + 1) // 2) / 100 AS recall_pct,
    ((20000 * true_positives // nullif(true_positives + false_positives, 0) + 1) // 2) / 100 AS precision_pct
FROM range(101) thresholds (threshold_pct)
LEFT JOIN (SELECT is_fraud, score, amount, unnest(range(101)) AS threshold_pct FROM scored) USING (threshold_pct)
GROUP BY threshold_pct
