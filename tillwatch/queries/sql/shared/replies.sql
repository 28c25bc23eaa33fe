-- The successful replies, numbered per transaction and per transaction and version.
SELECT
    *,
    round(probability::VARCHAR::DECIMAL(38, 30), 4) AS score,
    CASE WHEN score >= 0.85 THEN 'ALTO' WHEN score >= 0.70 THEN 'MEDIO' WHEN score >= 0.55 THEN 'BAJO' END
        AS risk_level,
    row_number() OVER (PARTITION BY txn_id ORDER BY scored_at, score_id) AS reply_no,
    row_number() OVER (PARTITION BY txn_id, model_version ORDER BY scored_at, score_id) AS version_reply_no
FROM score_log
WHERE probability BETWEEN 0 AND 1
