SELECT
    model_version,
    sum(size)::BIGINT AS scored,
    sum(hits)::BIGINT AS frauds,
    CASE WHEN frauds NOT IN (0, scored)
        THEN sum((recall - earlier_recall) * (exactness + earlier_exactness) / 2)
    END AS auc_pr,
    CASE WHEN frauds NOT IN (0, scored)
        THEN sum(hits * (legitimate_up_to - (size - hits) / 2)) / frauds / (scored - frauds)
    END AS auc_roc
FROM (
    SELECT
        *,
        lag(recall, 1, 0) OVER curve AS earlier_recall,
        lag(exactness, 1, exactness) OVER curve AS earlier_exactness
    FROM (
        SELECT
            model_version,
            probability,
            count(*) AS size,
            count(*) FILTER (is_fraud) AS hits,
            sum(hits) OVER downwards / nullif(sum(hits) OVER (PARTITION BY model_version), 0) AS recall,
            sum(hits) OVER downwards / sum(size) OVER downwards AS exactness,
            sum(size - hits) OVER (PARTITION BY model_version ORDER BY probability) AS legitimate_up_to
        FROM transactions JOIN replies USING (txn_id)
        WHERE version_reply_no = 1
        GROUP BY model_version, probability
        WINDOW downwards AS (PARTITION BY model_version ORDER BY probability DESC)
    )
    WINDOW curve AS (PARTITION BY model_version ORDER BY probability DESC)
)
GROUP BY model_version
