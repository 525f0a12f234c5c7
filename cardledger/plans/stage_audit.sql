-- Records and amounts per stage of the authorization flow.
WITH d AS ({{authorize_sequential}})
SELECT 'received' AS stage, CAST(NULL AS VARCHAR) AS reason, count(*) AS records,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount FROM purchase_log
UNION ALL
SELECT 'deduplicated', NULL, count(*), CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) FROM d
UNION ALL
SELECT 'accepted', 'OK', count(*), CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) FROM d WHERE reason = 'OK'
UNION ALL
SELECT 'rejected', reason, count(*), CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) FROM d
WHERE reason <> 'OK' GROUP BY reason
