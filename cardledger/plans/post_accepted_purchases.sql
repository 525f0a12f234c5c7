-- Accepted live decisions (lowest seq per id) as PURCHASE adjustments.
SELECT id AS source_id, card_no, amount, ts, seq, 'PURCHASE' AS type FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM decision_log WHERE status = 'ACCEPTED')
WHERE k = 1
