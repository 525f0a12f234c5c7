-- Complete cards with no purchase_log row at all.
SELECT c.card_no, c.credit_limit, c.balance FROM ({{list_cards}}) c
WHERE NOT EXISTS (SELECT 1 FROM purchase_log p WHERE p.card_no = c.card_no)
