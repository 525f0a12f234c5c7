-- Valid requests (lowest seq per request id) recorded as purchases with an id derived from the request id.
WITH first AS (
  SELECT seq FROM (SELECT seq, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS k FROM purchase_requests)
  WHERE k = 1),
v AS (SELECT * FROM ({{validate_purchase_requests}}) WHERE valid AND seq IN (SELECT seq FROM first)),
h AS (SELECT v.*, md5('cardledger|' || v.request_id) AS hx, r.received_at
      FROM v JOIN (SELECT DISTINCT ON (seq) seq, received_at FROM purchase_requests) r USING (seq))
SELECT request_id,
       substr(hx, 1, 8) || '-' || substr(hx, 9, 4) || '-' || substr(hx, 13, 4) || '-' || substr(hx, 17, 4) || '-'
         || substr(hx, 21, 12) AS id,
       card_no, amount, date_trunc('millisecond', received_at) AS ts, seq
FROM h
