-- Live decisions move balances unchecked; purchases left open before the last of them are judged after it.
WITH RECURSIVE
live AS (SELECT DISTINCT ON (id) * FROM decision_log ORDER BY id, seq),
cut AS (SELECT coalesce(max(seq), -1) AS c FROM decision_log),
ev AS (
  SELECT DISTINCT 0 AS late, seq, card_no, 'limit' AS kind, CAST(NULL AS VARCHAR) AS id, credit_limit AS value FROM limit_log
  UNION ALL SELECT DISTINCT 0, seq, card_no, 'balance', NULL, balance FROM balance_log
  UNION ALL SELECT DISTINCT 0, seq, card_no, 'adjustment', NULL, amount FROM adjustment_log
  UNION ALL SELECT 0, seq, card_no, status, id, amount FROM live
  UNION ALL SELECT 1, seq, card_no, 'purchase', id, amount FROM ({{dedupe_redeliveries}}) WHERE id NOT IN (SELECT id FROM live)),
e AS (
  SELECT ev.*, row_number() OVER (PARTITION BY card_no ORDER BY CASE WHEN seq > c THEN 2 ELSE late END, seq) AS rn FROM ev, cut),
walk(card_no, rn, balance, lim, reason) AS (
  SELECT DISTINCT card_no, CAST(0 AS BIGINT), CAST(NULL AS DECIMAL(18,2)), CAST(NULL AS DECIMAL(18,2)), CAST(NULL AS VARCHAR) FROM e
  UNION ALL
  SELECT card_no, rn,
         CAST(CASE WHEN kind = 'balance' THEN value
                   WHEN kind IN ('adjustment', 'ACCEPTED') THEN coalesce(balance, 0) + coalesce(value, 0)
                   WHEN r = 'OK' THEN balance + value ELSE balance END AS DECIMAL(18,2)),
         CAST(CASE WHEN kind = 'limit' THEN value ELSE lim END AS DECIMAL(18,2)), r
  FROM (
    SELECT e.card_no, e.rn, e.kind, e.value, w.balance, w.lim,
           CASE WHEN e.kind <> 'purchase' THEN NULL
                WHEN e.value IS NULL OR e.value <= 0 THEN 'INVALID_AMOUNT'
                WHEN w.balance IS NULL AND w.lim IS NULL THEN 'UNKNOWN_CARD'
                WHEN w.balance IS NULL THEN 'MISSING_BALANCE'
                WHEN w.lim IS NULL THEN 'MISSING_LIMIT'
                WHEN w.balance + e.value > w.lim THEN 'OVER_LIMIT'
                ELSE 'OK' END AS r
    FROM walk w JOIN e ON e.card_no = w.card_no AND e.rn = w.rn + 1))
SELECT id, card_no, value AS amount, seq, CASE WHEN kind <> 'purchase' THEN 'LIVE' WHEN seq < c THEN 'BACKLOG' ELSE 'NEW' END AS source,
       CASE WHEN kind <> 'purchase' THEN kind WHEN reason = 'OK' THEN 'ACCEPTED' ELSE 'REJECTED' END AS status,
       reason, balance AS balance_after
FROM e JOIN walk w USING (card_no, rn), cut
WHERE id IS NOT NULL
