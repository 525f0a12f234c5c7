-- Balance after each adjustment: current external balance (or zero) plus the running sum.
SELECT a.seq, a.card_no, a.amount, a.type,
       CAST(coalesce(b.balance, 0) + sum(a.amount) OVER (PARTITION BY a.card_no ORDER BY a.seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS balance
FROM adjustment_log a LEFT JOIN ({{latest_balances}}) b USING (card_no)
