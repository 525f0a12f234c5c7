-- Purchase ids delivered at two or more distinct log positions.
SELECT id, arg_min(card_no, seq) AS card_no, count(DISTINCT seq) AS deliveries,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM purchase_log GROUP BY id HAVING count(DISTINCT seq) >= 2
