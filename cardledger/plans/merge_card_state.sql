-- The card table from all entries: cards whose current limit or current balance exists.
WITH l AS (SELECT card_no, credit_limit FROM (
       SELECT *, row_number() OVER (PARTITION BY card_no ORDER BY seq DESC) AS k FROM limit_log) WHERE k = 1),
b AS (SELECT card_no, balance FROM (
       SELECT *, row_number() OVER (PARTITION BY card_no ORDER BY seq DESC) AS k FROM balance_log) WHERE k = 1)
SELECT card_no, l.credit_limit, b.balance FROM l FULL OUTER JOIN b USING (card_no)
WHERE l.credit_limit IS NOT NULL OR b.balance IS NOT NULL
