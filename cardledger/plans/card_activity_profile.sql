-- Per card: purchases, first and last time, active UTC days, mean and largest amount.
SELECT card_no, count(*) AS purchases, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS active_days,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS mean_amount, max(amount) AS max_amount
FROM ({{dedupe_redeliveries}}) GROUP BY card_no
