-- Live acceptances that left their card above the limit in force, per card.
WITH ev AS (
  SELECT DISTINCT seq, card_no, 'limit' AS kind, credit_limit AS value FROM limit_log
  UNION ALL SELECT DISTINCT seq, card_no, 'balance', coalesce(balance, 0) FROM balance_log
  UNION ALL SELECT DISTINCT seq, card_no, 'add', amount FROM adjustment_log
  UNION ALL SELECT seq, card_no, 'accepted', coalesce(amount, 0)
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM decision_log WHERE status = 'ACCEPTED') WHERE k = 1),
parts AS (
  SELECT *, count(*) FILTER (kind = 'balance') OVER (PARTITION BY card_no ORDER BY seq) AS b,
         count(*) FILTER (kind = 'limit') OVER (PARTITION BY card_no ORDER BY seq) AS l
  FROM ev),
run AS (
  SELECT *, sum(value) FILTER (kind <> 'limit') OVER (PARTITION BY card_no, b ORDER BY seq) AS balance,
         first_value(CASE WHEN l > 0 THEN value END) OVER (PARTITION BY card_no, l ORDER BY seq) AS credit_limit
  FROM parts)
SELECT card_no, count(*) AS overspends, min(seq) AS first_seq, CAST(max(balance - credit_limit) AS DECIMAL(18,2)) AS max_excess
FROM run WHERE kind = 'accepted' AND balance > credit_limit GROUP BY card_no
