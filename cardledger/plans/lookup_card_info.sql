-- Requested numbers answered with limit and balance together, only for complete cards.
SELECT k.card_no, c.card_no IS NOT NULL AS found, c.credit_limit, c.balance
FROM (SELECT DISTINCT card_path AS card_no FROM card_queries WHERE card_path IS NOT NULL) k
LEFT JOIN ({{list_cards}}) c USING (card_no)
