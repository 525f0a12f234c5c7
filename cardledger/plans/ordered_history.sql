-- Purchases numbered per card in arrival order.
SELECT card_no, CAST(row_number() OVER (PARTITION BY card_no ORDER BY seq) AS INTEGER) AS position,
       id, amount, ts, seq
FROM ({{dedupe_redeliveries}})
