-- Full ledger replay: the four logs interleaved by seq per card, with the state after each event.
WITH RECURSIVE
ev AS (
  SELECT seq, card_no, 'limit' AS kind, CAST(NULL AS VARCHAR) AS id, credit_limit AS value FROM limit_log
  UNION ALL SELECT seq, card_no, 'balance', NULL, balance FROM balance_log
  UNION ALL SELECT seq, card_no, 'adjustment', NULL, amount FROM adjustment_log
  UNION ALL SELECT seq, card_no, 'purchase', id, amount FROM ({{dedupe_redeliveries}})),
e AS (SELECT *, row_number() OVER (PARTITION BY card_no ORDER BY seq) AS rn FROM ev),
walk(card_no, rn, balance, lim, reason) AS (
  SELECT DISTINCT card_no, CAST(0 AS BIGINT), CAST(NULL AS DECIMAL(18,2)), CAST(NULL AS DECIMAL(18,2)),
         CAST(NULL AS VARCHAR)
  FROM e
  UNION ALL
  SELECT card_no, rn,
         CAST(CASE kind WHEN 'limit' THEN balance
                        WHEN 'balance' THEN value
                        WHEN 'adjustment' THEN coalesce(balance, 0) + value
                        ELSE CASE WHEN r = 'OK' THEN balance + value ELSE balance END END AS DECIMAL(18,2)),
         CAST(CASE WHEN kind = 'limit' THEN value ELSE lim END AS DECIMAL(18,2)),
         r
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
SELECT e.seq, e.card_no, e.kind, e.id,
       CASE WHEN e.kind IN ('adjustment', 'purchase') THEN e.value END AS amount,
       w.reason, w.balance AS balance_after, w.lim AS limit_after
FROM e JOIN walk w USING (card_no, rn)
