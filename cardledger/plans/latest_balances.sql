-- Current external balance per card: the entry with the largest seq, dropped when it is a tombstone.
SELECT card_no, balance, seq FROM (
  SELECT card_no, balance, seq, row_number() OVER (PARTITION BY card_no ORDER BY seq DESC) AS k
  FROM balance_log)
WHERE k = 1 AND balance IS NOT NULL
