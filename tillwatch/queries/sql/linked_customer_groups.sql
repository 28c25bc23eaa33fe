WITH RECURSIVE labels (customer_id, group_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM transactions
    UNION ALL
    SELECT l.customer_id, min(offered.group_id)
    FROM (SELECT kind, token, min(group_id) AS group_id FROM labels JOIN links USING (customer_id) GROUP BY ALL) offered
    JOIN links l USING (kind, token)
    JOIN recurring.labels held ON held.customer_id = l.customer_id
    WHERE offered.group_id < held.group_id
    GROUP BY l.customer_id
)
SELECT
    customer_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    (sum(count(*) FILTER (is_fraud)) OVER (PARTITION BY group_id))::BIGINT AS group_frauds
FROM labels JOIN transactions USING (customer_id)
GROUP BY customer_id, group_id
