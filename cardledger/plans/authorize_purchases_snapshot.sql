-- Every purchase (first delivery) judged against the current balance and limit.
WITH p AS ({{dedupe_redeliveries}}),
j AS (
  SELECT p.*, b.balance, l.credit_limit,
         CASE WHEN p.amount IS NULL OR p.amount <= 0 THEN 'INVALID_AMOUNT'
              WHEN b.balance IS NULL AND l.credit_limit IS NULL THEN 'UNKNOWN_CARD'
              WHEN b.balance IS NULL THEN 'MISSING_BALANCE'
              WHEN l.credit_limit IS NULL THEN 'MISSING_LIMIT'
              WHEN b.balance + p.amount > l.credit_limit THEN 'OVER_LIMIT'
              ELSE 'OK' END AS reason
  FROM p LEFT JOIN ({{latest_balances}}) b USING (card_no) LEFT JOIN ({{latest_limits}}) l USING (card_no))
SELECT id, card_no, amount, ts, seq, balance, credit_limit, reason,
       CASE WHEN reason = 'OK' THEN 'ACCEPTED' ELSE 'REJECTED' END AS status
FROM j
