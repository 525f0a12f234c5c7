-- Monthly balances per card: what each replayed event changed, summed by the UTC month of its own time.
WITH t AS (
  SELECT DISTINCT seq, ts, NULL AS type FROM balance_log
  UNION ALL SELECT DISTINCT seq, ts, type FROM adjustment_log
  UNION ALL SELECT seq, ts, NULL FROM ({{dedupe_redeliveries}})),
r AS (
  SELECT DISTINCT ON (seq) * FROM ({{replay_ledger}})),
c AS (
  SELECT r.card_no, r.kind, r.reason, t.type, CAST(date_trunc('month', t.ts) AS DATE) AS month,
         coalesce(balance_after, 0) - coalesce(before, 0) AS change
  FROM (SELECT *, lag(balance_after) OVER (PARTITION BY card_no ORDER BY seq) AS before FROM r) r JOIN t USING (seq)
  WHERE r.kind IN ('balance', 'adjustment') OR r.reason = 'OK'),
m AS (
  SELECT card_no, month, coalesce(sum(change) FILTER (kind = 'purchase'), 0) AS purchases,
         coalesce(sum(change) FILTER (type = 'PAYMENT'), 0) AS payments, sum(change) AS net
  FROM c GROUP BY card_no, month),
d AS (
  SELECT card_no, CAST(unnest(generate_series(min(month), (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM m GROUP BY card_no),
s AS (
  SELECT card_no, month, coalesce(purchases, 0) AS purchases, coalesce(payments, 0) AS payments, coalesce(net, 0) AS net,
         sum(coalesce(net, 0)) OVER (PARTITION BY card_no ORDER BY month) AS closing
  FROM d LEFT JOIN m USING (card_no, month))
SELECT card_no, month, closing - net AS opening_balance, purchases, payments, net - purchases - payments AS other_changes,
       closing AS closing_balance
FROM s
