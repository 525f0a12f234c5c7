-- One row per purchase id: the delivery with the lowest seq.
SELECT id, card_no, amount, ts, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM purchase_log)
WHERE k = 1
