-- Requested numbers answered with the current balance, or not found.
SELECT k.card_no, b.balance IS NOT NULL AS found, b.balance
FROM (SELECT DISTINCT card_path AS card_no FROM card_queries WHERE card_path IS NOT NULL) k
LEFT JOIN ({{latest_balances}}) b USING (card_no)
