WITH RECURSIVE reached (customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id FROM transactions WHERE is_fraud
    UNION ALL
    SELECT l.customer_id, min(hops) + 1, min(nearest_source)
    FROM (
        SELECT kind, token, min(hops) AS hops, min(nearest_source) AS nearest_source
        FROM reached JOIN links USING (customer_id)
        GROUP BY ALL
    )
    JOIN links l USING (kind, token)
    WHERE l.customer_id NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY l.customer_id
)
SELECT * FROM reached
