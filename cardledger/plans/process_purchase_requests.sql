-- Every request's outcome: valid ones join the replayed ledger as purchases, at their own seq.
WITH r AS (
  SELECT v.* FROM ({{validate_purchase_requests}}) v
  JOIN (SELECT request_id, min(seq) AS seq FROM purchase_requests GROUP BY request_id) f USING (request_id, seq)),
logged AS (SELECT id, card_no, amount, ts, seq FROM purchase_log),
l AS (
  WITH purchase_log AS (
    SELECT * FROM logged
    UNION ALL SELECT 'request ' || request_id, card_no, amount, NULL, seq FROM r WHERE valid)
  SELECT * FROM ({{replay_ledger}}))
SELECT r.request_id, r.seq, r.card_no, r.amount,
       CASE WHEN NOT r.valid THEN 'REFUSED' WHEN l.reason = 'OK' THEN 'ACCEPTED' ELSE 'REJECTED' END AS outcome,
       coalesce(r.error, l.reason) AS reason, l.balance_after
FROM r LEFT JOIN l ON l.id = 'request ' || r.request_id
