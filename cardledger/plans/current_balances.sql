-- End balance per card: current external balance (or zero) plus all adjustments.
WITH s AS (SELECT card_no, sum(amount) AS total, count(*) AS n FROM adjustment_log GROUP BY card_no)
SELECT card_no, CAST(coalesce(b.balance, 0) + coalesce(s.total, 0) AS DECIMAL(18,2)) AS balance,
       coalesce(s.n, 0) AS adjustments
FROM ({{latest_balances}}) b FULL OUTER JOIN s USING (card_no)
