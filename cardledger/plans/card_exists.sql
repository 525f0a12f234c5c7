-- Requested numbers and whether each holds a current limit.
SELECT k.card_no, l.card_no IS NOT NULL AS taken
FROM (SELECT DISTINCT card_path AS card_no FROM card_queries WHERE card_path IS NOT NULL) k
LEFT JOIN ({{latest_limits}}) l USING (card_no)
