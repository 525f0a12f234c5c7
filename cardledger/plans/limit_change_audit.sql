-- Every limit entry after a card's first, with the previous entry's value.
SELECT card_no, seq, ts, old_limit, new_limit,
       CASE WHEN new_limit IS NULL AND old_limit IS NOT NULL THEN 'REMOVED'
            WHEN old_limit IS NULL AND new_limit IS NOT NULL THEN 'RESTORED'
            WHEN new_limit > old_limit THEN 'RAISED'
            WHEN new_limit < old_limit THEN 'LOWERED'
            ELSE 'UNCHANGED' END AS change
FROM (
  SELECT card_no, seq, ts, credit_limit AS new_limit,
         lag(credit_limit) OVER (PARTITION BY card_no ORDER BY seq) AS old_limit,
         row_number() OVER (PARTITION BY card_no ORDER BY seq) AS k
  FROM limit_log)
WHERE k > 1
