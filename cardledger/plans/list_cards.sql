-- Complete cards: both a current limit and a current balance.
SELECT l.card_no, l.credit_limit, b.balance
FROM ({{latest_limits}}) l JOIN ({{latest_balances}}) b USING (card_no)
