-- Per day, every card's state after its last event that falls on or before that day, summed over all cards.
WITH t AS (
  SELECT DISTINCT seq, ts FROM limit_log UNION ALL SELECT DISTINCT seq, ts FROM balance_log
  UNION ALL SELECT DISTINCT seq, ts FROM adjustment_log UNION ALL SELECT seq, ts FROM ({{dedupe_redeliveries}})),
r AS (
  SELECT DISTINCT ON (seq) * FROM ({{replay_ledger}})),
f AS (
  SELECT r.*, max(CAST(ts AS DATE)) OVER (PARTITION BY card_no ORDER BY seq) AS falls FROM r JOIN t USING (seq)),
e AS (
  SELECT card_no, falls, arg_max(struct_pack(b := balance_after, l := limit_after), seq) AS s FROM f GROUP BY card_no, falls),
v AS (
  SELECT *, lead(falls) OVER (PARTITION BY card_no ORDER BY falls) AS until FROM e),
d AS (
  SELECT CAST(unnest(generate_series(min(falls), max(falls), INTERVAL 1 DAY)) AS DATE) AS day FROM e)
SELECT day, coalesce(sum(s.b) FILTER (s.b > 0), 0) AS owed, count(*) FILTER (s.b IS NOT NULL AND s.l IS NOT NULL) AS cards,
       coalesce(sum(s.l - s.b) FILTER (s.l > s.b), 0) AS open_credit, count(*) FILTER (s.b > s.l) AS over_limit
FROM d JOIN v ON falls <= day AND (until IS NULL OR day < until)
GROUP BY day
