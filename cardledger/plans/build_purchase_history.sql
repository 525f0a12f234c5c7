-- Every live decision numbered per card in seq order.
SELECT card_no, CAST(row_number() OVER (PARTITION BY card_no ORDER BY seq) AS INTEGER) AS position,
       id, amount, ts, status, seq
FROM decision_log
