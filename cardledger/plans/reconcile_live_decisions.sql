-- Each live decision (lowest seq per id) next to the fresh replay's decision.
WITH live AS (
  SELECT id, card_no, status FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM decision_log) WHERE k = 1)
SELECT live.id, live.card_no, live.status AS live_status, r.status AS replay_status, r.reason AS replay_reason,
       coalesce(r.status = live.status, false) AS agree
FROM live LEFT JOIN ({{authorize_sequential}}) r USING (id)
