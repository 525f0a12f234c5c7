-- Current limit per card: the entry with the largest seq, dropped when it is a tombstone.
SELECT card_no, credit_limit, seq FROM (
  SELECT card_no, credit_limit, seq, row_number() OVER (PARTITION BY card_no ORDER BY seq DESC) AS k
  FROM limit_log)
WHERE k = 1 AND credit_limit IS NOT NULL
