WITH cards AS (
    SELECT
        event_date,
        max(score)::DOUBLE AS highest,
        bool_or(is_fraud) AS defrauded,
        row_number() OVER (PARTITION BY event_date ORDER BY max(score) DESC NULLS LAST, card_hash) <= 100
            AND max(score) IS NOT NULL AS checked
    FROM scored
    GROUP BY event_date, card_hash
)
SELECT
    event_date,
    count(*) FILTER (checked) AS checked_cards,
    min(highest) FILTER (checked) AS lowest_score,
    count(*) FILTER (checked AND defrauded) AS found_cards,
    count(*) FILTER (defrauded) AS defrauded_cards,
    ((20000 * found_cards // checked_cards + 1) // 2) / 100 AS precision_pct,
    ((20000 * found_cards // nullif(defrauded_cards, 0) + 1) // 2) / 100 AS recall_pct
FROM cards
GROUP BY event_date
HAVING checked_cards > 0
