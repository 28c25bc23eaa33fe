SELECT
    txn_id,
    CASE
        WHEN record_id IS NULL THEN 'no_transaction'
        WHEN logged IS NULL AND arrived_at >= log_start THEN 'never_scored'
        WHEN successes = 0 THEN 'only_failed'
    END AS problem,
    coalesce(logged, 0) AS replies,
    amount
FROM (SELECT *, (SELECT min(scored_at) FROM score_log) AS log_start FROM transactions)
FULL JOIN (
    SELECT txn_id, count(DISTINCT score_id) AS logged, count(*) FILTER (probability BETWEEN 0 AND 1) AS successes
    FROM score_log
    GROUP BY txn_id
) USING (txn_id)
WHERE problem IS NOT NULL
