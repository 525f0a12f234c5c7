-- The replayed ledger's events as records of five topics; values are JSON without spaces.
WITH t AS (
  SELECT DISTINCT seq, ts, CAST(NULL AS VARCHAR) AS type FROM limit_log
  UNION ALL SELECT DISTINCT seq, ts, NULL FROM balance_log
  UNION ALL SELECT DISTINCT seq, ts, type FROM adjustment_log
  UNION ALL SELECT seq, ts, NULL FROM ({{dedupe_redeliveries}})),
r AS (
  SELECT r.*, CAST(floor(epoch_us(t.ts) / 1000.0) AS BIGINT) AS ms, coalesce(t.type, 'PURCHASE') AS type,
         coalesce(CAST(r.amount AS VARCHAR), 'null') AS number, coalesce(r.reason = 'OK', false) AS ok
  FROM (SELECT DISTINCT ON (seq) * FROM ({{replay_ledger}})) r JOIN t USING (seq))
SELECT 'limits' AS topic, seq, card_no AS record_key, CAST(limit_after AS VARCHAR) AS record_value, NULL AS type_header
FROM r WHERE kind = 'limit'
UNION ALL SELECT 'balances', seq, card_no, CAST(balance_after AS VARCHAR), NULL FROM r WHERE kind IN ('balance', 'adjustment') OR ok
UNION ALL SELECT 'balance-adjustments', seq, card_no,
       '{"cardNo":"' || card_no || '","amount":' || number || ',"timestamp":' || ms || ',"type":"' || type || '"}', 'BalanceAdjustment'
FROM r WHERE kind = 'adjustment' OR ok
UNION ALL SELECT CASE WHEN ok THEN 'accepted-purchases' ELSE 'rejected-purchases' END, seq, card_no,
       '{"id":"' || id || '","cardNo":"' || card_no || '","amount":' || number || ',"timestamp":' || ms || '}', 'Purchase'
FROM r WHERE kind = 'purchase'
