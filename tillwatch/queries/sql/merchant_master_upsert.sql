SELECT
    coalesce(listed.merchant_id, seen.merchant_id) AS merchant_id,
    CASE WHEN listed.merchant_id IS NULL THEN seen.merchant_id ELSE listed.merchant_name END AS merchant_name,
    coalesce(seen.mcc, listed.category_mcc) AS category_mcc,
    coalesce(seen.country, listed.country) AS country,
    CASE
        WHEN listed.merchant_id IS NULL THEN 'inserted'
        WHEN seen.merchant_id IS NULL OR (seen.mcc = listed.category_mcc AND seen.country = listed.country)
            THEN 'unchanged'
        ELSE 'updated'
    END AS change_kind
FROM merchants listed
FULL JOIN (
    SELECT * FROM transactions
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY event_time DESC, txn_id DESC) = 1
) seen ON seen.merchant_id = listed.merchant_id
