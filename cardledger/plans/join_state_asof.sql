-- Each purchase with the limit and balance of the latest entries before it (tombstones give null).
WITH p AS ({{dedupe_redeliveries}})
SELECT p.id, p.card_no, p.seq,
       (SELECT b.balance FROM balance_log b WHERE b.card_no = p.card_no AND b.seq < p.seq
        ORDER BY b.seq DESC LIMIT 1) AS balance_asof,
       (SELECT l.credit_limit FROM limit_log l WHERE l.card_no = p.card_no AND l.seq < p.seq
        ORDER BY l.seq DESC LIMIT 1) AS limit_asof
FROM p
