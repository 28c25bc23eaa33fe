-- Customers with three or more alerts since midnight UTC seven days before the report date.
-- Scores are added as whole ten-thousandths, so that equal means are equal in the sort.
SELECT
    customer_id,
    count(*) AS total_alerts,
    sum(bigint(rint(probability * 10000))) / (count(*) * 10000) AS mean_risk,
    max(probability) AS max_risk
FROM gold_alerts
WHERE alert_time >= timestamp_seconds(unix_date(date_sub(:report_date, 7)) * 86400L)
GROUP BY customer_id
HAVING total_alerts >= 3
ORDER BY total_alerts DESC, mean_risk DESC, customer_id
