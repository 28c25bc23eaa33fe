SELECT
    category_mcc,
    channel,
    coalesce(sum(amount) FILTER (is_fraud AND is_alert), 0)::DECIMAL(22, 2) AS caught_amount,
    coalesce(sum(amount) FILTER (is_fraud AND score < 0.55), 0)::DECIMAL(22, 2) AS missed_amount,
    coalesce(sum(amount) FILTER (is_fraud AND score IS NULL), 0)::DECIMAL(22, 2) AS unscored_amount,
    coalesce(sum(amount) FILTER (NOT is_fraud AND is_alert), 0)::DECIMAL(22, 2) AS false_alert_amount
FROM scored LEFT JOIN merchants USING (merchant_id)
GROUP BY ALL
