WITH RECURSIVE edges AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY node_kind, node_id) AS share
    FROM (
        SELECT 'customer' AS node_kind, customer_id AS node_id, 'merchant' AS to_kind, merchant_id AS to_id,
            count(*) AS weight
        FROM transactions GROUP BY ALL
        UNION ALL
        SELECT 'merchant', merchant_id, 'customer', customer_id, count(*) FROM transactions GROUP BY ALL
    )
),
bases AS (
    SELECT 'customer' AS node_kind, customer_id AS node_id, 1 / count(*) OVER () AS base
    FROM transactions
    WHERE is_fraud
    GROUP BY customer_id
),
steps AS (
    SELECT DISTINCT 0 AS step, node_kind, node_id, coalesce(base, 0) AS risk
    FROM edges LEFT JOIN bases USING (node_kind, node_id)
    UNION ALL
    SELECT step + 1, to_kind, to_id, 0.15 * coalesce(max(base), 0) + 0.85 * sum(risk * share)
    FROM steps
    JOIN edges USING (node_kind, node_id)
    LEFT JOIN bases ON bases.node_kind = to_kind AND bases.node_id = to_id
    WHERE step < 10
    GROUP BY step, to_kind, to_id
)
SELECT node_kind, node_id, risk FROM steps WHERE step = 10
