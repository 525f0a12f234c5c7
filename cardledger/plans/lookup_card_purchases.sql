-- History rows per requested card; one empty row for a complete idle card; else not found.
WITH k AS (SELECT DISTINCT card_path AS card_no FROM card_queries WHERE card_path IS NOT NULL),
h AS ({{build_purchase_history}})
SELECT k.card_no, true AS found, h.position, h.id, h.amount, h.ts, h.status
FROM k JOIN h USING (card_no)
UNION ALL
SELECT k.card_no, c.card_no IS NOT NULL AS found, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR),
       CAST(NULL AS DECIMAL(18,2)), CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS VARCHAR)
FROM k LEFT JOIN ({{list_cards}}) c USING (card_no)
WHERE k.card_no NOT IN (SELECT card_no FROM decision_log)
