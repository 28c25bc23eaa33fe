SELECT
    rule_name,
    count(*) FILTER (fires[rule_no]) AS hits,
    count(*) FILTER (fires[rule_no] AND is_fraud) AS fraud_hits,
    count(*) FILTER (fires[rule_no] AND is_fraud AND firing = 1) AS sole_fraud_hits,
    ((20000 * fraud_hits // nullif(hits, 0) + 1) // 2) / 100 AS precision_pct,
    ((20000 * fraud_hits // nullif(count(*) FILTER (is_fraud), 0) + 1) // 2) / 100 AS recall_pct
FROM (
    VALUES (1, 'impossible_travel'), (2, 'velocity'), (3, 'high_amount'), (4, 'new_device'), (5, 'odd_hour'), (6, 'any')
) rules (rule_no, rule_name)
LEFT JOIN (
    SELECT
        is_fraud,
        [geo_speed > 900, vel_customer_5m >= 3, z_amount_customer > 3, new_device = 1, odd_hour = 1] AS five,
        list_sum(five::INT[]) AS firing,
        list_append(five, firing > 0) AS fires,
        unnest(range(1, 7)) AS rule_no
    FROM features JOIN transactions USING (txn_id)
) USING (rule_no)
GROUP BY rule_name
