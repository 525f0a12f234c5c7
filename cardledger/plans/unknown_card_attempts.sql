-- Purchases on numbers that appear in neither the limit nor the balance log.
SELECT card_no, count(*) AS attempts, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({{dedupe_redeliveries}}) p
WHERE card_no NOT IN (SELECT card_no FROM limit_log UNION SELECT card_no FROM balance_log)
GROUP BY card_no
