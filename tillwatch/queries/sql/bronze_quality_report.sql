SELECT
    (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
    count(*) AS raw_rows,
    count(DISTINCT txn_id) AS distinct_txns,
    count(*) FILTER (amount < 0) AS negative_amounts,
    count(*) FILTER ((isfinite(lat) AND isfinite(lon) AND (lat <> 0 OR lon <> 0)) IS NOT TRUE) AS no_position,
    count(*) FILTER (coalesce(device_id, '') = '') AS no_device,
    count(*) FILTER (channel <> 'POS' AND (card_present OR terminal_id IS NOT NULL)) AS channel_conflicts,
    count(*) FILTER (m.merchant_id IS NULL) AS unlisted_merchants,
    count(*) FILTER (category_mcc <> mcc) AS mcc_mismatches,
    count(*) FILTER (event_time > arrived_at) AS clock_ahead
FROM card_transactions c LEFT JOIN merchants m ON m.merchant_id = c.merchant_id
GROUP BY ALL
