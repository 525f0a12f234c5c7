-- Requested numbers answered with the current limit, or not found.
SELECT k.card_no, l.credit_limit IS NOT NULL AS found, l.credit_limit
FROM (SELECT DISTINCT card_path AS card_no FROM card_queries WHERE card_path IS NOT NULL) k
LEFT JOIN ({{latest_limits}}) l USING (card_no)
