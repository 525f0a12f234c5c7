-- Unpaid parts of each card's charges by age. The newest charges that add up to the balance are the unpaid ones.
WITH t AS (
  SELECT DISTINCT seq, ts FROM limit_log UNION ALL SELECT DISTINCT seq, ts FROM balance_log
  UNION ALL SELECT DISTINCT seq, ts FROM adjustment_log UNION ALL SELECT seq, ts FROM ({{dedupe_redeliveries}})),
r AS (
  SELECT DISTINCT ON (seq) * FROM ({{replay_ledger}})),
c AS (
  SELECT card_no, seq, ts, coalesce(balance_after, 0) - coalesce(lag(balance_after) OVER (PARTITION BY card_no ORDER BY seq), 0) AS change
  FROM r JOIN t USING (seq)),
b AS (
  SELECT card_no, coalesce(arg_max(struct_pack(b := balance_after), seq).b, 0) AS balance FROM r GROUP BY card_no),
u AS (
  SELECT card_no, balance, date_diff('microsecond', ts, (SELECT max(ts) FROM t)) // 86400000000 AS age,
         least(change, balance - coalesce(sum(change) OVER (
           PARTITION BY card_no ORDER BY seq DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS unpaid
  FROM c JOIN b USING (card_no) WHERE change > 0 AND balance > 0)
SELECT card_no, balance, coalesce(sum(unpaid) FILTER (age <= 30), 0) AS days_0_30,
       coalesce(sum(unpaid) FILTER (age BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(unpaid) FILTER (age BETWEEN 61 AND 90), 0) AS days_61_90, coalesce(sum(unpaid) FILTER (age > 90), 0) AS days_over_90
FROM u WHERE unpaid > 0 GROUP BY card_no, balance
