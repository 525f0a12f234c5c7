-- Lags between each purchase and its live decision per day, and the longest queue met by one of the day's purchases.
WITH t AS (SELECT DISTINCT seq, appended_at FROM append_times),
p AS (SELECT id, ts, seq FROM ({{dedupe_redeliveries}})),
d AS (SELECT id, min(seq) AS seq FROM decision_log GROUP BY id),
pairs AS (
  SELECT p.seq AS s, d.seq AS e, CAST(coalesce(a.appended_at, p.ts) AS DATE) AS day,
         (epoch_us(b.appended_at) - epoch_us(a.appended_at)) / 1000000.0 AS lag
  FROM p JOIN d USING (id) LEFT JOIN t a ON a.seq = p.seq LEFT JOIN t b ON b.seq = d.seq),
queue AS (
  SELECT s, sum(step) OVER (ORDER BY s) AS waiting
  FROM (SELECT s, CASE WHEN e > s THEN 1 ELSE 0 END AS step FROM pairs UNION ALL SELECT e, -1 FROM pairs WHERE e > s))
SELECT day, count(*) AS decisions, avg(e - s) AS mean_seq_lag, max(e - s) AS max_seq_lag, avg(lag) AS mean_lag_s,
       quantile_disc(lag, 0.95) AS p95_lag_s, max(lag) AS max_lag_s, CAST(max(waiting) AS BIGINT) AS max_waiting
FROM pairs JOIN queue USING (s) GROUP BY day
