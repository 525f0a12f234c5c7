-- The ledger replayed once per factor on its own copy of every card. Amounts are in cents, so that scaled limits stay exact.
WITH f AS (SELECT unnest([0.50, 0.80, 1.00, 1.25, 2.00])::DECIMAL(4,2) AS factor),
p AS (SELECT f.factor || ' ' || id AS id, f.factor || ' ' || card_no AS card_no, CAST(amount * 100 AS DECIMAL(18,2)) AS amount, ts, seq FROM purchase_log, f),
l AS (SELECT f.factor || ' ' || card_no AS card_no, CAST(credit_limit * factor * 100 AS DECIMAL(18,2)) AS credit_limit, ts, seq FROM limit_log, f),
b AS (SELECT f.factor || ' ' || card_no AS card_no, CAST(balance * 100 AS DECIMAL(18,2)) AS balance, ts, seq FROM balance_log, f),
a AS (SELECT f.factor || ' ' || card_no AS card_no, CAST(amount * 100 AS DECIMAL(18,2)) AS amount, ts, type, seq FROM adjustment_log, f),
r AS (
  WITH purchase_log AS (SELECT * FROM p), limit_log AS (SELECT * FROM l), balance_log AS (SELECT * FROM b), adjustment_log AS (SELECT * FROM a)
  SELECT *, CAST(split_part(card_no, ' ', 1) AS DECIMAL(4,2)) AS factor FROM ({{replay_ledger}})),
debt AS (SELECT factor, sum(greatest(coalesce(balance, 0), 0)) AS debt
         FROM (SELECT factor, arg_max(struct_pack(b := balance_after), seq).b AS balance FROM r GROUP BY factor, card_no) GROUP BY factor)
SELECT factor, count(*) FILTER (reason = 'OK') AS accepted,
       CAST(coalesce(sum(amount) FILTER (reason = 'OK'), 0) / 100 AS DECIMAL(18,2)) AS accepted_amount,
       count(*) FILTER (reason = 'OVER_LIMIT') AS over_limit,
       CAST(coalesce(sum(amount) FILTER (reason = 'OVER_LIMIT'), 0) / 100 AS DECIMAL(18,2)) AS over_limit_amount,
       CAST(any_value(debt) / 100 AS DECIMAL(18,2)) AS outstanding
FROM r JOIN debt USING (factor) GROUP BY factor
