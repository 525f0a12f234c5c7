-- Limit and balance per card from the entries stamped at or before 2026-02-15T00:00:00Z.
WITH l AS (
  SELECT card_no, credit_limit FROM (
    SELECT card_no, credit_limit, row_number() OVER (PARTITION BY card_no ORDER BY seq DESC) AS k
    FROM limit_log WHERE ts <= TIMESTAMPTZ '2026-02-15 00:00:00+00') WHERE k = 1),
b AS (
  SELECT card_no, balance FROM (
    SELECT card_no, balance, row_number() OVER (PARTITION BY card_no ORDER BY seq DESC) AS k
    FROM balance_log WHERE ts <= TIMESTAMPTZ '2026-02-15 00:00:00+00') WHERE k = 1)
SELECT card_no, l.credit_limit, b.balance FROM l FULL OUTER JOIN b USING (card_no)
