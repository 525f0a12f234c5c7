-- Sequential authorization per card: each purchase (first delivery of its id)
-- is judged against the balance left by the card's earlier accepted purchases.
WITH RECURSIVE ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM purchase_log),
purchases AS (SELECT id, card_no, amount, ts, seq FROM ranked WHERE k = 1),
lim_ranked AS (
  SELECT card_no, credit_limit, row_number() OVER (PARTITION BY card_no ORDER BY seq DESC) AS k FROM limit_log),
bal_ranked AS (
  SELECT card_no, balance, row_number() OVER (PARTITION BY card_no ORDER BY seq DESC) AS k FROM balance_log),
lim AS (SELECT card_no, credit_limit FROM lim_ranked WHERE k = 1),
bal AS (SELECT card_no, balance FROM bal_ranked WHERE k = 1),
p AS (
  SELECT purchases.*, bal.balance AS opening, lim.credit_limit,
         row_number() OVER (PARTITION BY purchases.card_no ORDER BY seq) AS rn
  FROM purchases LEFT JOIN bal USING (card_no) LEFT JOIN lim USING (card_no)),
walk(card_no, rn, balance) AS (
  SELECT card_no, rn, opening FROM p WHERE rn = 1
  UNION ALL
  SELECT p.card_no, p.rn + 1,
         CAST(CASE WHEN amount > 0 AND balance + amount <= credit_limit
                   THEN balance + amount ELSE balance END AS DECIMAL(18,2))
  FROM walk JOIN p USING (card_no, rn)),
judged AS (
  SELECT p.id, p.card_no, p.amount, p.ts, p.seq, walk.balance AS balance_before,
         CASE WHEN p.amount IS NULL OR p.amount <= 0 THEN 'INVALID_AMOUNT'
              WHEN walk.balance IS NULL AND p.credit_limit IS NULL THEN 'UNKNOWN_CARD'
              WHEN walk.balance IS NULL THEN 'MISSING_BALANCE'
              WHEN p.credit_limit IS NULL THEN 'MISSING_LIMIT'
              WHEN walk.balance + p.amount > p.credit_limit THEN 'OVER_LIMIT'
              ELSE 'OK' END AS reason
  FROM p JOIN walk USING (card_no, rn))
SELECT id, card_no, amount, ts, seq, reason,
       CASE WHEN reason = 'OK' THEN 'ACCEPTED' ELSE 'REJECTED' END AS status,
       balance_before,
       CAST(CASE WHEN reason = 'OK' THEN balance_before + amount ELSE balance_before END AS DECIMAL(18,2)) AS balance_after
FROM judged
