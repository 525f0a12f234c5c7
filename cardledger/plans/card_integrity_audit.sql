-- Half-made cards: exactly one of current limit and current balance.
SELECT card_no,
       CASE WHEN b.balance IS NULL THEN 'MISSING_BALANCE' ELSE 'MISSING_LIMIT' END AS problem,
       l.credit_limit, b.balance
FROM ({{latest_limits}}) l FULL OUTER JOIN ({{latest_balances}}) b USING (card_no)
WHERE (l.credit_limit IS NULL) <> (b.balance IS NULL)
