SELECT *, merchant_id AS merchant_name, count(*) OVER (PARTITION BY merchant_id) AS variants
FROM (SELECT DISTINCT merchant_id, mcc AS category_mcc, country FROM card_transactions)
