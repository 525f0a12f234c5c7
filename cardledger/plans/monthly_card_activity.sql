-- Accepted and rejected purchases and external adjustments per card and UTC month.
WITH d AS ({{authorize_sequential}}),
rows AS (
  SELECT card_no, date_trunc('month', CAST(timezone('UTC', ts) AS DATE)) AS month,
         CASE WHEN status = 'ACCEPTED' THEN 1 ELSE 0 END AS acc,
         CASE WHEN status = 'ACCEPTED' THEN amount END AS acc_amount,
         CASE WHEN status = 'REJECTED' THEN 1 ELSE 0 END AS rej, CAST(NULL AS DECIMAL(18,2)) AS adj
  FROM d
  UNION ALL
  SELECT card_no, date_trunc('month', CAST(timezone('UTC', ts) AS DATE)), 0, NULL, 0, amount FROM adjustment_log)
SELECT card_no, CAST(month AS DATE) AS month, CAST(sum(acc) AS BIGINT) AS accepted,
       CAST(coalesce(sum(acc_amount), 0) AS DECIMAL(18,2)) AS accepted_amount,
       CAST(sum(rej) AS BIGINT) AS rejected, CAST(coalesce(sum(adj), 0) AS DECIMAL(18,2)) AS adjustment_amount
FROM rows GROUP BY card_no, month
